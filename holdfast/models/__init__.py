"""Training, persistence, scoring and analysis of the churn classifiers, built on Spark MLlib."""
