"""User engagement: activity counts, rankings and enrichment over the feed tables.

Aggregations run before joins wherever the result allows it, so hot keys
(user 1, post 1, album 1) are combined map-side and joins see one row per
key; distinct counts shuffle on (group, value) pairs, which spreads a hot
group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.text import clean_text, email_domain, full_name, normalized_email, sql_whitespace
from feedmart.operators.rank import top_k
from feedmart.sinks.publish import publish
from feedmart.sinks.store import read_table
from feedmart.sources.tables import load
from feedmart.workspace import new_run_root


def _t(spark, folder, *names):
    return [load(spark, folder, n) for n in names]


# --- todos --------------------------------------------------------------------------

def todo_completion_by_user(todos: DataFrame) -> DataFrame:
    """Per user: todos done, open and unknown, and the completion rate among known ones."""
    c = F.col("completed")
    agg = todos.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_todos"),
        F.count_if(c).alias("n_completed"),
        F.count_if(~c).alias("n_open"),
        F.count_if(c.isNull()).alias("n_unknown"),
    )
    known = F.col("n_completed") + F.col("n_open")
    return agg.withColumn(
        "completion_rate",
        F.round(F.col("n_completed").cast("double") / F.nullif(known, F.lit(0)).cast("double"), 6),
    )


def todo_completion_by_user_job(spark: SparkSession, folder: str) -> DataFrame:
    return todo_completion_by_user(load(spark, folder, "todos"))


TODO_COMPLETION_BY_USER_SQL = """
SELECT user_id, count(*)::BIGINT AS n_todos,
       count(*) FILTER (WHERE completed)::BIGINT AS n_completed,
       count(*) FILTER (WHERE NOT completed)::BIGINT AS n_open,
       count(*) FILTER (WHERE completed IS NULL)::BIGINT AS n_unknown,
       round(count(*) FILTER (WHERE completed)::DOUBLE
             / nullif(count(*) FILTER (WHERE completed IS NOT NULL), 0), 6) AS completion_rate
FROM todos GROUP BY user_id
"""


# --- albums and photos ------------------------------------------------------------

def photos_per_album(photos: DataFrame) -> DataFrame:
    """Distinct photo ids per album_id (repeated rows and re-sent ids count once)."""
    return photos.groupBy("album_id").agg(F.count_distinct("id").alias("n_photos"))


def top_albums_by_photos(photos: DataFrame, albums: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` albums with most distinct photos, with the album title (null if unknown)."""
    best = top_k(photos_per_album(photos), [F.col("n_photos").desc(), F.col("album_id").asc()], k)
    titles = albums.select(F.col("id").alias("album_id"), "title")
    # The ranked side holds at most k rows: broadcasting it is bounded, and so is what it leaves of the titles.
    named = titles.join(F.broadcast(best.select("album_id")), "album_id", "left_semi")
    return best.join(F.broadcast(named), "album_id", "left").select("rank", "album_id", "n_photos", "title")


def top_albums_by_photos_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_albums_by_photos(*_t(spark, folder, "photos", "albums"))


TOP_ALBUMS_BY_PHOTOS_SQL = """
WITH n AS (SELECT album_id, count(DISTINCT id) AS n_photos FROM photos GROUP BY album_id),
r AS (SELECT row_number() OVER (ORDER BY n_photos DESC, album_id) AS rank, album_id, n_photos FROM n)
SELECT r.rank::INTEGER AS rank, r.album_id, r.n_photos::BIGINT AS n_photos, a.title
FROM r LEFT JOIN albums a ON a.id = r.album_id WHERE r.rank <= 10
"""


def child_stats_join(albums: DataFrame, photos: DataFrame) -> DataFrame:
    """Every album with its number of distinct photos (0 if none) and largest photo size."""
    stats = photos.groupBy("album_id").agg(
        F.count_distinct("id").alias("photo_count"), F.max("size").alias("max_size")
    )
    joined = albums.join(stats, albums["id"] == stats["album_id"], "left")
    return joined.select(
        albums["id"], albums["user_id"], albums["title"],
        F.coalesce(F.col("photo_count"), F.lit(0)).cast("long").alias("photo_count"),
        F.col("max_size"),
    )


def child_stats_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return child_stats_join(*_t(spark, folder, "albums", "photos"))


CHILD_STATS_JOIN_SQL = """
SELECT a.id, a.user_id, a.title, coalesce(p.n, 0)::BIGINT AS photo_count, p.max_size
FROM albums a LEFT JOIN (SELECT album_id, count(DISTINCT id) AS n, max(size) AS max_size
                         FROM photos GROUP BY album_id) p ON p.album_id = a.id
"""


def album_size_histogram(albums: DataFrame, photos: DataFrame) -> DataFrame:
    """Albums bucketed by photo count in powers of two (0 is its own bucket)."""
    n = child_stats_join(albums, photos).select(F.col("photo_count").alias("n"))
    # Largest power of two not above n: 1 shifted by (number of binary digits - 1).
    low = F.when(F.col("n") == 0, F.lit(0)).otherwise(F.expr("shiftleft(1L, length(bin(n)) - 1)"))
    bucketed = n.withColumn("bucket_low", low.cast("long")).withColumn(
        "bucket_high", F.when(F.col("n") == 0, F.lit(0)).otherwise(F.col("bucket_low") * 2 - 1).cast("long")
    )
    return bucketed.groupBy("bucket_low", "bucket_high").agg(
        F.count(F.lit(1)).alias("n_albums"), F.sum("n").cast("long").alias("n_photos")
    )


def album_size_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return album_size_histogram(*_t(spark, folder, "albums", "photos"))


ALBUM_SIZE_HISTOGRAM_SQL = """
WITH n AS (SELECT coalesce(p.n, 0) AS n FROM albums a
           LEFT JOIN (SELECT album_id, count(DISTINCT id) AS n FROM photos GROUP BY album_id) p
           ON p.album_id = a.id),
b AS (SELECT n, CASE WHEN n = 0 THEN 0 ELSE (1::BIGINT << (length(bin(n)) - 1)) END AS bucket_low FROM n)
SELECT bucket_low::BIGINT AS bucket_low,
       (CASE WHEN bucket_low = 0 THEN 0 ELSE 2 * bucket_low - 1 END)::BIGINT AS bucket_high,
       count(*)::BIGINT AS n_albums, sum(n)::BIGINT AS n_photos
FROM b GROUP BY 1, 2
"""


def photo_bytes_by_user(photos: DataFrame, albums: DataFrame) -> DataFrame:
    """Per album owner: distinct photos and their total bytes.

    A photo id's size is its largest size over all its rows; it counts for
    every album its rows name, and once per owner.
    """
    sizes = photos.groupBy("id").agg(F.max("size").alias("size"))
    placed = photos.select("id", "album_id").distinct()
    owners = albums.select(F.col("id").alias("album_id"), "user_id")
    owned = placed.join(owners, "album_id").join(sizes, "id").select("user_id", "id", "size").distinct()
    return owned.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_photos"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_bytes"),
    )


def photo_bytes_by_user_job(spark: SparkSession, folder: str) -> DataFrame:
    return photo_bytes_by_user(*_t(spark, folder, "photos", "albums"))


PHOTO_BYTES_BY_USER_SQL = """
WITH sizes AS (SELECT id, max(size) AS size FROM photos GROUP BY id),
owned AS (SELECT DISTINCT a.user_id, p.id, s.size
          FROM (SELECT DISTINCT id, album_id FROM photos) p
          JOIN albums a ON a.id = p.album_id JOIN sizes s ON s.id = p.id)
SELECT user_id, count(*)::BIGINT AS n_photos, coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM owned GROUP BY user_id
"""


# --- comments and commenters -------------------------------------------------------

def _commenters(comments: DataFrame) -> DataFrame:
    return comments.select("id", "post_id", normalized_email("email").alias("email"))


def top_commenters(comments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` addresses with most distinct comments, and how many posts they commented on."""
    per = (
        _commenters(comments)
        .where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count_distinct("id").alias("n_comments"), F.count_distinct("post_id").alias("n_posts"))
    )
    return top_k(per, [F.col("n_comments").desc(), F.col("email").asc()], k)


def top_commenters_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_commenters(load(spark, folder, "comments"))


_EMAIL_SQL = f"nullif(lower(trim(email, {sql_whitespace()})), '')"

TOP_COMMENTERS_SQL = f"""
WITH c AS (SELECT id, post_id, {_EMAIL_SQL} AS email FROM comments),
g AS (SELECT email, count(DISTINCT id) AS n_comments, count(DISTINCT post_id) AS n_posts
      FROM c WHERE email IS NOT NULL GROUP BY email)
SELECT rank::INTEGER AS rank, email, n_comments::BIGINT AS n_comments, n_posts::BIGINT AS n_posts FROM (
  SELECT row_number() OVER (ORDER BY n_comments DESC, email) AS rank, * FROM g) WHERE rank <= 20
"""


def commenter_email_domains(comments: DataFrame) -> DataFrame:
    """Comments and distinct addresses per e-mail domain (null domain when no '@')."""
    c = _commenters(comments).where(F.col("email").isNotNull())
    return c.withColumn("domain", email_domain(F.col("email"))).groupBy("domain").agg(
        F.count_distinct("id").alias("n_comments"), F.count_distinct("email").alias("n_addresses")
    )


def commenter_email_domains_job(spark: SparkSession, folder: str) -> DataFrame:
    return commenter_email_domains(load(spark, folder, "comments"))


COMMENTER_EMAIL_DOMAINS_SQL = f"""
WITH c AS (SELECT id, {_EMAIL_SQL} AS email FROM comments)
SELECT CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', -1) END AS domain,
       count(DISTINCT id)::BIGINT AS n_comments, count(DISTINCT email)::BIGINT AS n_addresses
FROM c WHERE email IS NOT NULL GROUP BY 1
"""


def post_comment_stats(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post: distinct comments and distinct commenter addresses (0 when none)."""
    per = _commenters(comments).groupBy("post_id").agg(
        F.count_distinct("id").alias("n_comments"), F.count_distinct("email").alias("n_commenters")
    )
    joined = posts.select(F.col("id").alias("post_id")).join(per, "post_id", "left")
    return joined.select(
        "post_id",
        F.coalesce("n_comments", F.lit(0)).cast("long").alias("n_comments"),
        F.coalesce("n_commenters", F.lit(0)).cast("long").alias("n_commenters"),
    )


def post_comment_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return post_comment_stats(*_t(spark, folder, "posts", "comments"))


POST_COMMENT_STATS_SQL = f"""
WITH c AS (SELECT post_id, count(DISTINCT id) AS n, count(DISTINCT {_EMAIL_SQL}) AS m
           FROM comments GROUP BY post_id)
SELECT p.id AS post_id, coalesce(c.n, 0)::BIGINT AS n_comments, coalesce(c.m, 0)::BIGINT AS n_commenters
FROM posts p LEFT JOIN c ON c.post_id = p.id
"""


def commenter_identity_resolution(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Pairs (comment, user) whose addresses match ignoring case and surrounding blanks."""
    c = _commenters(comments).where(F.col("email").isNotNull()).select(F.col("id").alias("comment_id"), "email")
    u = users.select(F.col("id").alias("user_id"), normalized_email("email").alias("email")).where(
        F.col("email").isNotNull()
    )
    return c.distinct().join(u, "email").select("comment_id", "user_id").distinct()


def commenter_identity_resolution_job(spark: SparkSession, folder: str) -> DataFrame:
    return commenter_identity_resolution(*_t(spark, folder, "comments", "users"))


COMMENTER_IDENTITY_RESOLUTION_SQL = f"""
SELECT DISTINCT c.id AS comment_id, u.id AS user_id
FROM comments c JOIN users u ON {_EMAIL_SQL.replace('email', 'c.email')} = {_EMAIL_SQL.replace('email', 'u.email')}
"""


def lookup_join(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments with the title and author of their post; comments of unknown posts are dropped.

    A hot post is split across tasks by adaptive skew-join handling.
    """
    p = posts.select(F.col("id").alias("post_id"), F.col("user_id").alias("author_id"), F.col("title").alias("post_title"))
    return comments.select(F.col("id").alias("comment_id"), "post_id").join(p, "post_id").select(
        "comment_id", "post_id", "author_id", "post_title"
    )


def lookup_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_join(*_t(spark, folder, "comments", "posts"))


LOOKUP_JOIN_SQL = """
SELECT c.id AS comment_id, c.post_id, p.user_id AS author_id, p.title AS post_title
FROM comments c JOIN posts p ON p.id = c.post_id
"""


# --- users ------------------------------------------------------------------------

def clean_columns(users: DataFrame) -> DataFrame:
    """Users with trimmed text, blanks as nulls and a derived full name; no row dropped."""
    return users.select(
        "id",
        clean_text("name").alias("name"),
        clean_text("username").alias("username"),
        clean_text("email").alias("email"),
        clean_text(F.col("company.name")).alias("company_name"),
        full_name("name").alias("full_name"),
    )


def clean_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_columns(load(spark, folder, "users"))


_WS = sql_whitespace()


def _clean_sql(expr: str) -> str:
    return f"nullif(trim({expr}, {_WS}), '')"


CLEAN_COLUMNS_SQL = f"""
SELECT id, {_clean_sql('name')} AS name, {_clean_sql('username')} AS username, {_clean_sql('email')} AS email,
       {_clean_sql('company.name')} AS company_name, {_clean_sql("replace(name, '#', ' ')")} AS full_name
FROM users
"""


def company_key(users: DataFrame) -> DataFrame:
    """Users with ``company_key``: company name trimmed and lower-cased, null when blank."""
    return users.withColumn("company_key", F.lower(clean_text(F.col("company.name"))))


def group_stats(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Users and posts per company, company names compared trimmed and ignoring case."""
    posts_per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    keyed = company_key(users).select(F.col("id").alias("user_id"), "company_key")
    joined = keyed.join(posts_per_user, "user_id", "left")
    return joined.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_posts")
    )


def group_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_stats(*_t(spark, folder, "users", "posts"))


GROUP_STATS_SQL = f"""
WITH u AS (SELECT id, lower({_clean_sql('company.name')}) AS company_key FROM users),
p AS (SELECT user_id, count(*) AS n FROM posts GROUP BY user_id)
SELECT company_key, count(*)::BIGINT AS n_users, coalesce(sum(p.n), 0)::BIGINT AS n_posts
FROM u LEFT JOIN p ON p.user_id = u.id GROUP BY company_key
"""


def activity_rollup(users: DataFrame, todos: DataFrame, posts: DataFrame, albums: DataFrame) -> DataFrame:
    """Per user seen anywhere: todos, completed todos, posts and albums (0 when none).

    All inputs are tagged and stacked, then grouped once: one shuffle, with
    map-side partial counts so a hot user never reaches a task as raw rows.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    parts = [
        users.select(F.col("id").alias("user_id"), zero.alias("t"), zero.alias("c"), zero.alias("p"), zero.alias("a")),
        todos.select("user_id", one.alias("t"), F.when(F.col("completed"), one).otherwise(zero).alias("c"),
                     zero.alias("p"), zero.alias("a")),
        posts.select("user_id", zero.alias("t"), zero.alias("c"), one.alias("p"), zero.alias("a")),
        albums.select("user_id", zero.alias("t"), zero.alias("c"), zero.alias("p"), one.alias("a")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return stacked.groupBy("user_id").agg(
        F.sum("t").alias("n_todos"), F.sum("c").alias("n_completed"),
        F.sum("p").alias("n_posts"), F.sum("a").alias("n_albums"),
    )


def activity_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return activity_rollup(*_t(spark, folder, "users", "todos", "posts", "albums"))


ACTIVITY_ROLLUP_SQL = """
WITH s AS (
  SELECT id AS user_id, 0 AS t, 0 AS c, 0 AS p, 0 AS a FROM users
  UNION ALL SELECT user_id, 1, CASE WHEN completed THEN 1 ELSE 0 END, 0, 0 FROM todos
  UNION ALL SELECT user_id, 0, 0, 1, 0 FROM posts
  UNION ALL SELECT user_id, 0, 0, 0, 1 FROM albums)
SELECT user_id, sum(t)::BIGINT AS n_todos, sum(c)::BIGINT AS n_completed,
       sum(p)::BIGINT AS n_posts, sum(a)::BIGINT AS n_albums
FROM s GROUP BY user_id
"""


def users_without_activity(users: DataFrame, todos: DataFrame, posts: DataFrame, albums: DataFrame,
                           comments: DataFrame) -> DataFrame:
    """Users with no todos, posts or albums and whose address wrote no comment."""
    active = (
        todos.select("user_id").union(posts.select("user_id")).union(albums.select("user_id"))
        .distinct()
    )
    written = _commenters(comments).where(F.col("email").isNotNull()).select("email").distinct()
    u = users.select(F.col("id").alias("user_id"), normalized_email("email").alias("email"), full_name("name").alias("full_name"))
    idle = u.join(active, "user_id", "left_anti").join(written, "email", "left_anti")
    return idle.select("user_id", "full_name")


def users_without_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return users_without_activity(*_t(spark, folder, "users", "todos", "posts", "albums", "comments"))


USERS_WITHOUT_ACTIVITY_SQL = f"""
SELECT u.id AS user_id, {_clean_sql("replace(u.name, '#', ' ')")} AS full_name FROM users u
WHERE NOT EXISTS (SELECT 1 FROM todos t WHERE t.user_id = u.id)
  AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.user_id = u.id)
  AND NOT EXISTS (SELECT 1 FROM albums a WHERE a.user_id = u.id)
  AND NOT EXISTS (SELECT 1 FROM comments c
                  WHERE {_EMAIL_SQL.replace('email', 'c.email')} = {_EMAIL_SQL.replace('email', 'u.email')})
"""


def users_posts_enrichment(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts of known users with the author's cleaned full name and company name."""
    authors = clean_columns(users).select(F.col("id").alias("user_id"), "full_name", "company_name")
    return posts.select(F.col("id").alias("post_id"), "user_id", "title", "body").join(authors, "user_id").select(
        "post_id", "user_id", "title", "body", "full_name", "company_name"
    )


def users_posts_enrichment_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish cleaned users, enriched posts, user statistics and company statistics."""
    root = root or new_run_root(spark, "users_posts_enrichment")
    users, posts, comments, albums, photos = _t(spark, folder, "users", "posts", "comments", "albums", "photos")
    publish(clean_columns(users), root, "cleaned_users", ["id"])
    publish(users_posts_enrichment(users, posts), root, "enriched_posts", ["post_id"])
    publish(user_stats(users, posts, comments, albums, photos), root, "user_stats", ["user_id"])
    publish(group_stats(users, posts), root, "company_stats", ["company_key"])
    return read_table(spark, root, "enriched_posts")


USERS_POSTS_ENRICHMENT_SQL = f"""
SELECT p.id AS post_id, p.user_id, p.title, p.body,
       {_clean_sql("replace(u.name, '#', ' ')")} AS full_name, {_clean_sql('u.company.name')} AS company_name
FROM posts p JOIN users u ON u.id = p.user_id
"""


def user_stats(users: DataFrame, posts: DataFrame, comments: DataFrame, albums: DataFrame,
               photos: DataFrame) -> DataFrame:
    """Per user: posts written, distinct comments received, albums and distinct photos owned."""
    post_owner = posts.select(F.col("id").alias("post_id"), "user_id")
    n_posts = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"))
    received = (
        comments.select("post_id", "id").distinct().join(post_owner, "post_id")
        .groupBy("user_id").agg(F.count_distinct("id").alias("n_comments_received"))
    )
    album_owner = albums.select(F.col("id").alias("album_id"), "user_id")
    n_albums = albums.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_albums"))
    n_photos = (
        photos.select("album_id", "id").distinct().join(album_owner, "album_id")
        .groupBy("user_id").agg(F.count_distinct("id").alias("n_photos"))
    )
    base = users.select(F.col("id").alias("user_id"), full_name("name").alias("full_name"))
    out = base
    for part in (n_posts, received, n_albums, n_photos):
        out = out.join(part, "user_id", "left")
    counts = ["n_posts", "n_comments_received", "n_albums", "n_photos"]
    return out.select("user_id", "full_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def user_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_stats(*_t(spark, folder, "users", "posts", "comments", "albums", "photos"))


USER_STATS_SQL = f"""
SELECT u.id AS user_id, {_clean_sql("replace(u.name, '#', ' ')")} AS full_name,
  coalesce((SELECT count(*) FROM posts p WHERE p.user_id = u.id), 0)::BIGINT AS n_posts,
  coalesce((SELECT count(DISTINCT c.id) FROM comments c JOIN posts p ON p.id = c.post_id
            WHERE p.user_id = u.id), 0)::BIGINT AS n_comments_received,
  coalesce((SELECT count(*) FROM albums a WHERE a.user_id = u.id), 0)::BIGINT AS n_albums,
  coalesce((SELECT count(DISTINCT ph.id) FROM photos ph JOIN albums a ON a.id = ph.album_id
            WHERE a.user_id = u.id), 0)::BIGINT AS n_photos
FROM users u
"""


# --- words --------------------------------------------------------------------------

# A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def post_title_terms(posts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent title terms, each counted once per post."""
    terms = posts.select(
        "id", F.array_distinct(F.transform(F.regexp_extract_all("title", F.lit(TERM_PATTERN), 0), F.lower)).alias("terms")
    )
    counts = terms.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_posts"))
    return top_k(counts, [F.col("n_posts").desc(), F.col("term").asc()], k)


def post_title_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    return post_title_terms(load(spark, folder, "posts"))


POST_TITLE_TERMS_SQL = r"""
WITH t AS (SELECT DISTINCT id, lower(unnest(regexp_extract_all(title, '[\p{L}\p{N}]+'))) AS term FROM posts),
c AS (SELECT term, count(*) AS n FROM t GROUP BY term)
SELECT rank::INTEGER AS rank, term, n::BIGINT AS n_posts FROM (
  SELECT row_number() OVER (ORDER BY n DESC, term) AS rank, term, n FROM c) WHERE rank <= 50
"""
