"""Common table expressions shared by the reference SQL of the jobs.

They restate, in DuckDB SQL, the cleaning rules of ``vidpulse.operators.clean``
and are used only to check the Spark jobs.
"""

# trim white space (spaces, tabs, line breaks)
def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


VALID_ID_SQL = "regexp_full_match({x}, '[A-Za-z0-9_-]{{11}}')"

CURRENT_VIDEOS_CTE = f"""
v_trim AS (
  SELECT * REPLACE ({trim_sql('video_id')} AS video_id) FROM videos
),
cur AS (
  SELECT * FROM v_trim WHERE {VALID_ID_SQL.format(x='video_id')}
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY collected_at DESC) = 1
)"""

CLEAN_COMMENTS_CTE = f"""
c_dist AS (
  SELECT DISTINCT * FROM comments WHERE video_id IS DISTINCT FROM 'video_id'
),
clean_comments AS (
  SELECT * REPLACE ({trim_sql('video_id')} AS video_id) FROM c_dist
  WHERE {trim_sql('video_id')} IN (SELECT video_id FROM cur)
)"""

VIDEO_FEATURES_CTE = """
sent AS (
  SELECT video_id, avg(pos) AS a_pos, avg(neu) AS a_neu, avg(neg) AS a_neg,
         avg(compound) AS a_compound, count(*) AS n
  FROM clean_comments GROUP BY video_id
),
base AS (
  SELECT cur.video_id, channel_id, published_at,
         coalesce(view_count, 0) AS view_count, coalesce(likes, 0) AS likes,
         coalesce(dislikes, 0) AS dislikes, coalesce(comment_count, 0) AS comment_count,
         sent.n, a_pos, a_neu, a_neg, a_compound
  FROM cur LEFT JOIN sent USING (video_id)
),
vf AS (
  SELECT video_id, channel_id, published_at, view_count, likes, dislikes, comment_count,
    coalesce(n, 0) AS comment_sample_size,
    CASE WHEN likes + dislikes = 0 THEN 0.0 ELSE likes / (likes + dislikes) END AS like_dislike_score,
    CASE WHEN like_dislike_score < 0.33 THEN -1 WHEN like_dislike_score <= 0.67 THEN 0 ELSE 1 END
      AS ld_score_ohe,
    view_count / greatest(likes, 1) AS view_like_ratio,
    view_count / greatest(dislikes, 1) AS view_dislike_ratio,
    dislikes / greatest(likes, 1) AS dislike_like_ratio,
    CASE WHEN n IS NULL THEN 1 ELSE 0 END AS no_comments,
    CASE WHEN n IS NULL THEN 0.0 ELSE a_pos END AS avg_pos,
    CASE WHEN n IS NULL THEN 1.0 ELSE a_neu END AS avg_neu,
    CASE WHEN n IS NULL THEN 0.0 ELSE a_neg END AS avg_neg,
    CASE WHEN n IS NULL THEN 0.0 ELSE a_compound END AS avg_compound
  FROM base
)"""

DECIMAL_SQL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

# The HTML entities seen in scraped category names.
UNESCAPE_SQL = ("replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), "
                "'&quot;', '\"'), '&#39;', ''''), '&amp;', '&')")

META_CTE = f"""
m0 AS (
  SELECT *, {trim_sql(UNESCAPE_SQL.format(x=trim_sql('genre')))} AS g,
         {trim_sql('duration')} AS d
  FROM video_meta WHERE video_id IS DISTINCT FROM 'video_id'
),
m1 AS (
  SELECT video_id, row_index, source_file,
    CASE WHEN g IN ('', 'nan', 'None') THEN NULL ELSE g END AS genre,
    CASE WHEN regexp_full_match(d, {DECIMAL_SQL}) AND isfinite(TRY_CAST(d AS DOUBLE))
         THEN TRY_CAST(trunc(TRY_CAST(d AS DOUBLE)) AS BIGINT) END AS duration
  FROM m0
),
m2 AS (SELECT * FROM m1 WHERE genre IS NOT NULL AND duration IS NOT NULL),
gdict AS (
  SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INTEGER AS genre_id
  FROM (SELECT DISTINCT genre FROM m2)
),
meta_rows AS (
  SELECT video_id, duration, genre, genre_id, row_index, source_file FROM m2 JOIN gdict USING (genre)
)"""

UPLOAD_EPOCH_SQL = """epoch(coalesce(
    try_strptime(regexp_replace({p}, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'),
    try_strptime({p} || '+00:00', '%Y-%m-%d %H:%M:%S%z'),
    try_strptime({p} || '+00:00', '%Y-%m-%dT%H:%M:%S%z'),
    try_strptime({p} || '+00:00', '%d/%m/%Y %H:%M%z')))"""

MODEL_TABLE_CTE = f"""
merged AS (
  SELECT vf.*, mr.duration, mr.genre_id, mr.source_file, mr.row_index
  FROM vf JOIN (SELECT * REPLACE ({trim_sql('video_id')} AS video_id) FROM meta_rows) mr
  USING (video_id)
),
mt AS (
  SELECT merged.*,
    coalesce(CAST(trunc((epoch(TIMESTAMPTZ '2021-12-13 00:00:00+00')
      - {UPLOAD_EPOCH_SQL.format(p=trim_sql('published_at'))}) / 86400) AS BIGINT), 0) AS age,
    ln(1 + dislikes) AS log_dislikes, ln(1 + likes) AS log_likes,
    ln(1 + view_count) AS log_view_count, ln(1 + comment_count) AS log_comment_count,
    ln(1 + view_like_ratio) AS log_view_like_ratio,
    CASE WHEN likes + dislikes = 0 THEN NULL ELSE 100.0 * dislikes / (likes + dislikes) END
      AS percentage_dislikes,
    ln(1 + percentage_dislikes) AS log_percentage_dislikes
  FROM merged
),
model_rows AS (
  SELECT * EXCLUDE (source_file, row_index) FROM mt
  QUALIFY row_number() OVER (PARTITION BY video_id
    ORDER BY source_file, row_index NULLS LAST, duration, genre_id) = 1
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
