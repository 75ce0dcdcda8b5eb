"""DuckDB SQL that computes the expected results for ``queries.importances``."""

KEYWORD_GROUPS = """(VALUES
    ('Engagement', 'engagement|session|playtime'), ('Spending', 'spending|purchase|transaction'),
    ('Social', 'social|friend|chat'), ('Progression', 'level|achievement|progression'),
    ('Risk', 'risk|inactivity'), ('Time', 'days|login|recency|decay')) AS keyword_groups(group_name, keywords)"""

EXPORT_IMPORTANCES = """
SELECT run_id, horizon, feature,
       row_number() OVER (PARTITION BY run_id, horizon ORDER BY importance DESC, feature)::INT AS place, importance
FROM feature_importances"""

TOP_FEATURES = f"""
SELECT run_id, horizon, place, feature, importance FROM ({EXPORT_IMPORTANCES})
WHERE horizon IN ('7day', '30day') AND place <= 30"""

FEATURE_ANALYSIS_REPORT = f"""
WITH best AS (SELECT * FROM ({EXPORT_IMPORTANCES}) WHERE place <= 15)
SELECT run_id, place, a.feature AS feature_7day, a.importance AS importance_7day,
       b.feature AS feature_30day, b.importance AS importance_30day
FROM (FROM best WHERE horizon = '7day') a FULL JOIN (FROM best WHERE horizon = '30day') b USING (run_id, place)"""

FEATURE_GROUPS = f"""
SELECT group_name, feature, count(*) OVER (PARTITION BY group_name) AS group_size
FROM (SELECT DISTINCT feature FROM feature_importances) JOIN {KEYWORD_GROUPS} ON regexp_matches(feature, keywords)"""

GROUP_IMPORTANCE = """
WITH themes AS (
    SELECT group_name, unnest(members) AS feature FROM (VALUES
        ('Engagement', ['engagement_score', 'session_frequency_per_week', 'total_playtime_hours', 'play_intensity']),
        ('Inactivity', ['days_since_last_login', 'recency_score', 'inactivity_risk', 'activity_decay']),
        ('Spending', ['total_spending_usd', 'spending_per_hour', 'is_spender', 'purchase_frequency']),
        ('Social', ['friend_count', 'chat_messages_sent', 'social_score', 'is_social'])) AS t(group_name, members))
SELECT run_id, group_name, count(*) AS member_count, sum(importance) AS total_importance,
       row_number() OVER (PARTITION BY run_id ORDER BY round(sum(importance), 9) DESC, group_name)::INT AS place
FROM feature_importances JOIN themes USING (feature) WHERE horizon = '7day' GROUP BY run_id, group_name"""
