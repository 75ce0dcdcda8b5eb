"""Text corpus preprocessing for language-model training.

===========================  ====================================================================================
``language_id``              word- and document-level language ID with a linear-chain conditional random field
``near_duplicates``          near-duplicate clustering with SetSketch banding and exact verification
``repeated_passages``        byte-level substring deduplication with a logarithmic family of suffix arrays
``embedding_duplicates``     near-duplicate vector clustering with p-stable hashing and exact cosine similarity
``decontamination``          benchmark contamination detection with suffix arrays over training text shards
``toxicity``                 calibrated nearest-neighbour scoring against labelled examples
``url_filter``               allow/block decisions from explicit rules and mined association rules
``mixing``                   sampling to target token proportions with iterative proportional fitting
``token_shards``             token ids stored as wavelet matrices, searchable without decoding
``web_archive``              content-addressed storage for WARC records
===========================  ====================================================================================

Each operator reads only the columns it specifies, so extra columns never cause name collisions. Rows with a null id
cannot be referenced and are dropped. Rows that share an id must be exact duplicates. Empty input produces an empty
result with the usual schema. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
