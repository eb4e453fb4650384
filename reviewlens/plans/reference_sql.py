"""Reference SQL for the named queries, in DuckDB's dialect.

Each statement reads the raw views ``review_rows`` and ``product_catalog``
and states the query's result the plain way: window functions over whole
partitions, pairs enumerated by joins, ranks by ``row_number``. It is slow
at scale by design and serves as an independent check of the Spark plans.

Building blocks are common table expressions, composed per query. Means are
rounded half away from zero with integer arithmetic,
``(2 * 10^d * |s| + n) // (2 * n)``, because DuckDB's ``round`` of a double
can differ from exact decimal rounding.
"""

from __future__ import annotations

# Text patterns of the lenient readers: whole number, plain decimal, date.
WHOLE = r"(?s)^\s*([+-]?[0-9]+)\s*\z"
DECIMAL = r"(?s)^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*\z"
DAY = r"(?s)^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"


def _whole(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{WHOLE}') THEN TRY_CAST(regexp_extract({col}, '{WHOLE}', 1) AS INTEGER) END"


def _decimal(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{DECIMAL}') THEN TRY_CAST(trim({col}) AS DOUBLE) END"


def _day(col: str) -> str:
    y = f"regexp_extract({col}, '{DAY}', 1)"
    m = f"coalesce(nullif(regexp_extract({col}, '{DAY}', 2), ''), '01')"
    d = f"coalesce(nullif(regexp_extract({col}, '{DAY}', 3), ''), '01')"
    return f"CASE WHEN regexp_matches({col}, '{DAY}') THEN TRY_CAST({y} || '-' || {m} || '-' || {d} AS DATE) END"


def _mean(total: str, n: str, digits: int) -> str:
    scale = 10**digits
    return (
        f"CASE WHEN {n} > 0 THEN sign({total}) * "
        f"((2 * {scale} * abs(CAST({total} AS HUGEINT)) + {n}) // (2 * {n})) / {scale}.0 END"
    )


# Typed review lines, before any row is dropped.
TYPED_REVIEWS_SQL = f"""
typed AS (
  SELECT author_id, product_id,
         {_whole('rating')} AS rating,
         {_decimal('is_recommended')} AS is_recommended,
         {_day('submission_time')} AS review_date,
         skin_type, skin_tone,
         rating AS raw_rating, is_recommended AS raw_flag, submission_time
  FROM review_rows
)"""

# The reviews table: readable lines only.
REVIEWS_SQL = f"""{TYPED_REVIEWS_SQL},
reviews AS (
  SELECT author_id, product_id, rating, is_recommended, review_date, skin_type, skin_tone
  FROM typed
  WHERE author_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL AND review_date IS NOT NULL
)"""

# The products table: every listing, typed.
PRODUCTS_SQL = f"""
products AS (
  SELECT product_id, product_name, brand_name, primary_category, secondary_category,
         {_decimal('price_usd')} AS price_usd,
         {_whole('loves_count')} AS loves_count
  FROM product_catalog
)"""

# Interactions: newest review per pair, reviewer activity and modal skin type.
INTERACTIONS_SQL = f"""{REVIEWS_SQL},
numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY author_id, product_id
    ORDER BY review_date DESC NULLS LAST, rating DESC NULLS LAST, is_recommended DESC NULLS LAST,
             skin_type ASC NULLS LAST, skin_tone ASC NULLS LAST) AS rn
  FROM reviews
),
kept AS (SELECT author_id, product_id, rating, is_recommended, review_date, skin_type, skin_tone FROM numbered WHERE rn = 1),
segment_votes AS (
  SELECT author_id, skin_type, count(*) AS votes FROM kept WHERE skin_type IS NOT NULL GROUP BY author_id, skin_type
),
modal AS (
  SELECT author_id, skin_type AS user_skin_type FROM (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY votes DESC, skin_type ASC) AS r FROM segment_votes
  ) WHERE r = 1
),
interactions AS (
  SELECT k.*, count(*) OVER (PARTITION BY k.author_id) AS user_review_count, m.user_skin_type
  FROM kept k LEFT JOIN modal m ON k.author_id = m.author_id
)"""

ITEM_STATS_SQL = f"""
item_stats AS (
  SELECT product_id, count(*) AS n_reviews,
         {_mean('sum(rating)', 'count(*)', 3)} AS avg_rating,
         {_mean('sum(is_recommended)', 'count(is_recommended)', 3)} AS pct_recommended
  FROM interactions GROUP BY product_id
)"""

PRODUCT_FEATURES_SQL = f"""{INTERACTIONS_SQL},{PRODUCTS_SQL},{ITEM_STATS_SQL},
product_features AS (
  SELECT s.product_id, s.n_reviews, s.avg_rating, s.pct_recommended,
         p.product_name, p.brand_name, p.primary_category, p.secondary_category, p.price_usd, p.loves_count
  FROM item_stats s LEFT JOIN products p ON s.product_id = p.product_id
)"""

SEGMENT_STATS_SQL = f"""
segment_stats AS (
  SELECT user_skin_type, product_id, n_reviews, avg_rating,
         CAST(row_number() OVER (PARTITION BY user_skin_type ORDER BY n_reviews DESC, product_id ASC) AS INTEGER)
           AS popularity_rank
  FROM (
    SELECT user_skin_type, product_id, count(*) AS n_reviews, {_mean('sum(rating)', 'count(*)', 3)} AS avg_rating
    FROM interactions WHERE user_skin_type IS NOT NULL GROUP BY user_skin_type, product_id
  )
)"""

SPLIT_SQL = f"""{INTERACTIONS_SQL},
user_ids AS (
  SELECT author_id AS id, n, CAST(row_number() OVER (ORDER BY n DESC, author_id ASC) - 1 AS INTEGER) AS idx
  FROM (SELECT author_id, count(*) AS n FROM interactions GROUP BY author_id)
),
item_ids AS (
  SELECT product_id AS id, n, CAST(row_number() OVER (ORDER BY n DESC, product_id ASC) - 1 AS INTEGER) AS idx
  FROM (SELECT product_id, count(*) AS n FROM interactions GROUP BY product_id)
),
split AS (
  SELECT i.*, u.idx AS user_idx, t.idx AS item_idx,
         CASE WHEN recency = 1 AND user_review_count >= 5 THEN 'test' ELSE 'train' END AS split
  FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY author_id ORDER BY review_date DESC, product_id ASC) AS INTEGER)
      AS recency
    FROM interactions
  ) i
  JOIN user_ids u ON i.author_id = u.id
  JOIN item_ids t ON i.product_id = t.id
),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test')"""

# Popularity lists and top-10 unseen recommendations, pairs enumerated in full.
BASELINES_SQL = f"""{SPLIT_SQL},
global_list AS (
  SELECT CAST(rank AS INTEGER) AS rank, item_idx, score FROM (
    SELECT item_idx, score, row_number() OVER (ORDER BY score DESC, item_idx ASC) AS rank
    FROM (SELECT item_idx, count(*) AS score FROM train GROUP BY item_idx)
  ) WHERE rank <= 100
),
segment_list AS (
  SELECT user_skin_type, CAST(rank AS INTEGER) AS rank, item_idx, score FROM (
    SELECT user_skin_type, item_idx, score,
           row_number() OVER (PARTITION BY user_skin_type ORDER BY score DESC, item_idx ASC) AS rank
    FROM (SELECT user_skin_type, item_idx, count(*) AS score FROM train
          WHERE user_skin_type IS NOT NULL GROUP BY user_skin_type, item_idx)
  ) WHERE rank <= 100
),
test_users AS (SELECT DISTINCT user_idx, user_skin_type FROM test),
global_candidates AS (
  SELECT u.user_idx, l.item_idx, l.score FROM test_users u CROSS JOIN global_list l
),
segment_candidates AS (
  SELECT u.user_idx, l.item_idx, l.score FROM test_users u JOIN segment_list l ON u.user_skin_type = l.user_skin_type
  UNION ALL
  SELECT u.user_idx, l.item_idx, l.score FROM test_users u CROSS JOIN global_list l WHERE u.user_skin_type IS NULL
),
global_recs AS (
  SELECT user_idx, CAST(rank AS INTEGER) AS rank, item_idx, score FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.user_idx ORDER BY c.score DESC, c.item_idx ASC) AS rank
    FROM global_candidates c ANTI JOIN train t ON c.user_idx = t.user_idx AND c.item_idx = t.item_idx
  ) WHERE rank <= 10
),
segment_recs AS (
  SELECT user_idx, CAST(rank AS INTEGER) AS rank, item_idx, score FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.user_idx ORDER BY c.score DESC, c.item_idx ASC) AS rank
    FROM segment_candidates c ANTI JOIN train t ON c.user_idx = t.user_idx AND c.item_idx = t.item_idx
  ) WHERE rank <= 10
),
hits AS (
  SELECT 'Most popular overall' AS method, t.user_idx, t.item_idx, CAST(coalesce(r.rank, 0) AS INTEGER) AS pos
  FROM test t LEFT JOIN global_recs r ON t.user_idx = r.user_idx AND t.item_idx = r.item_idx
  UNION ALL
  SELECT 'Most popular for skin type', t.user_idx, t.item_idx, CAST(coalesce(r.rank, 0) AS INTEGER)
  FROM test t LEFT JOIN segment_recs r ON t.user_idx = r.user_idx AND t.item_idx = r.item_idx
)"""


# Recall@10 (exact half-up) and NDCG@10 over rows carrying a hit position ``pos``.
METRICS_SQL = (
    f"{_mean('count(*) FILTER (WHERE pos > 0)', 'count(*)', 4)} AS recall_at_10, "
    f"round(avg(CASE WHEN pos > 0 THEN 1.0 / log2(pos + 1) ELSE 0.0 END), 4) AS ndcg_at_10"
)


BUCKET = (
    "CASE WHEN {c} >= 10 THEN '10+' WHEN {c} >= 5 THEN '5-9' WHEN {c} >= 3 THEN '3-4' "
    "WHEN {c} = 2 THEN '2' ELSE '1' END"
)


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


REFERENCE_SQL = {
    "ingest_reviews": _with(REVIEWS_SQL, "SELECT * FROM reviews"),
    "ingest_catalog": _with(PRODUCTS_SQL, "SELECT * FROM products"),
    "ingest_audit": _with(
        REVIEWS_SQL,
        """SELECT (SELECT count(*) FROM review_rows) AS raw_reviews,
                  (SELECT count(*) FROM reviews) AS clean_reviews,
                  (SELECT count(*) FROM product_catalog) AS catalog_rows""",
    ),
    "raw_rating_counts": _with(REVIEWS_SQL, "SELECT rating, count(*) AS n_reviews FROM reviews GROUP BY rating"),
    "raw_segment_counts": _with(
        REVIEWS_SQL, "SELECT skin_type, count(*) AS n_reviews FROM reviews GROUP BY skin_type"
    ),
    "rejected_review_rows": _with(
        TYPED_REVIEWS_SQL,
        """SELECT author_id, product_id, raw_rating AS rating, submission_time, reason FROM (
             SELECT *, CASE WHEN author_id IS NULL THEN 'missing_author'
                            WHEN product_id IS NULL THEN 'missing_product'
                            WHEN rating IS NULL THEN 'bad_rating'
                            WHEN review_date IS NULL THEN 'bad_date' END AS reason
             FROM typed) WHERE reason IS NOT NULL""",
    ),
    "raw_review_profile": _with(
        TYPED_REVIEWS_SQL,
        """SELECT 'rating' AS field, count(*) AS n_rows,
                  count(*) FILTER (WHERE raw_rating IS NULL) AS n_null,
                  count(*) FILTER (WHERE raw_rating IS NOT NULL AND rating IS NULL) AS n_unreadable,
                  count(*) FILTER (WHERE rating < 1 OR rating > 5) AS n_out_of_range
           FROM typed
           UNION ALL
           SELECT 'is_recommended', count(*), count(*) FILTER (WHERE raw_flag IS NULL),
                  count(*) FILTER (WHERE raw_flag IS NOT NULL AND is_recommended IS NULL), 0
           FROM typed
           UNION ALL
           SELECT 'submission_time', count(*), count(*) FILTER (WHERE submission_time IS NULL),
                  count(*) FILTER (WHERE submission_time IS NOT NULL AND review_date IS NULL), 0
           FROM typed""",
    ),
    "catalog_duplicate_ids": _with(
        PRODUCTS_SQL,
        """SELECT product_id, count(*) AS n_listings, count(DISTINCT price_usd) AS n_prices
           FROM products GROUP BY product_id HAVING count(*) >= 2""",
    ),
    "build_interactions": _with(INTERACTIONS_SQL, "SELECT * FROM interactions"),
    "build_product_features": _with(PRODUCT_FEATURES_SQL, "SELECT * FROM product_features"),
    "build_segment_product_stats": _with(INTERACTIONS_SQL + "," + SEGMENT_STATS_SQL, "SELECT * FROM segment_stats"),
    "interaction_audit": _with(
        INTERACTIONS_SQL,
        """SELECT count(*) AS n_interactions, count(DISTINCT author_id) AS n_users,
                  count(DISTINCT product_id) AS n_items FROM interactions""",
    ),
    "activity_counts": _with(
        INTERACTIONS_SQL,
        f"""SELECT {BUCKET.format(c='c')} AS reviews_per_customer, count(*) AS n_customers
            FROM (SELECT author_id, count(*) AS c FROM interactions GROUP BY author_id) GROUP BY 1""",
    ),
    "user_segment_counts": _with(
        INTERACTIONS_SQL,
        "SELECT user_skin_type, count(*) AS n_interactions FROM interactions GROUP BY user_skin_type",
    ),
    "segment_leaders": _with(
        INTERACTIONS_SQL + "," + SEGMENT_STATS_SQL + "," + PRODUCTS_SQL,
        """SELECT s.user_skin_type, s.popularity_rank, p.brand_name, p.product_name, s.n_reviews, s.avg_rating
           FROM segment_stats s JOIN products p ON s.product_id = p.product_id
           WHERE s.popularity_rank <= 3""",
    ),
    "dedup_audit": _with(
        INTERACTIONS_SQL,
        """SELECT (SELECT count(*) FROM reviews) AS n_reviews,
                  (SELECT count(*) FROM interactions) AS n_interactions,
                  (SELECT count(*) FROM reviews) - (SELECT count(*) FROM interactions) AS n_removed,
                  (SELECT count(*) FROM (SELECT author_id, product_id FROM reviews GROUP BY ALL HAVING count(*) >= 2))
                    AS n_repeated_pairs,
                  (SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (
                     SELECT count(*) AS c FROM reviews
                     GROUP BY author_id, product_id, rating, is_recommended, review_date, skin_type, skin_tone))
                    AS n_exact_repeats""",
    ),
    "orphan_product_reviews": _with(
        INTERACTIONS_SQL,
        """SELECT product_id, count(*) AS n_interactions, count(DISTINCT author_id) AS n_users
           FROM interactions WHERE product_id NOT IN (SELECT product_id FROM product_catalog)
           GROUP BY product_id""",
    ),
    "user_profiles": _with(
        INTERACTIONS_SQL,
        f"""SELECT author_id, count(*) AS n_reviews, max(user_skin_type) AS user_skin_type,
                   {BUCKET.format(c='count(*)')} AS activity_bucket,
                   min(review_date) AS first_review_date, max(review_date) AS last_review_date,
                   {_mean('sum(rating)', 'count(*)', 3)} AS avg_rating
            FROM interactions GROUP BY author_id""",
    ),
    "product_rating_histogram": _with(
        INTERACTIONS_SQL,
        """SELECT product_id,
                  count(*) FILTER (WHERE rating = 1) AS n_1, count(*) FILTER (WHERE rating = 2) AS n_2,
                  count(*) FILTER (WHERE rating = 3) AS n_3, count(*) FILTER (WHERE rating = 4) AS n_4,
                  count(*) FILTER (WHERE rating = 5) AS n_5,
                  count(*) FILTER (WHERE rating < 1 OR rating > 5) AS n_other
           FROM interactions GROUP BY product_id""",
    ),
    "monthly_trend_by_segment": _with(
        INTERACTIONS_SQL,
        f"""SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, user_skin_type,
                   count(*) AS n_reviews, {_mean('sum(rating)', 'count(*)', 3)} AS avg_rating
            FROM interactions GROUP BY 1, 2""",
    ),
    "monthly_active_reviewers": _with(
        INTERACTIONS_SQL,
        """SELECT CAST(date_trunc('month', review_date) AS DATE) AS month,
                  count(DISTINCT author_id) AS n_reviewers, count(DISTINCT product_id) AS n_products
           FROM interactions GROUP BY 1""",
    ),
    "report_top_products_by_segment": _with(
        PRODUCT_FEATURES_SQL + "," + SEGMENT_STATS_SQL,
        """SELECT s.user_skin_type AS skin_type, s.popularity_rank, f.brand_name, f.product_name,
                  f.secondary_category, f.price_usd, s.n_reviews, s.avg_rating
           FROM segment_stats s JOIN product_features f ON s.product_id = f.product_id
           WHERE s.popularity_rank <= 20""",
    ),
    "report_monthly_trend": _with(
        INTERACTIONS_SQL,
        f"""SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n_reviews,
                   {_mean('sum(rating)', 'count(*)', 3)} AS avg_rating
            FROM interactions GROUP BY 1""",
    ),
    "report_rating_distribution": _with(
        INTERACTIONS_SQL, "SELECT rating, count(*) AS n_reviews FROM interactions GROUP BY rating"
    ),
    "report_customer_activity": _with(
        INTERACTIONS_SQL,
        f"""SELECT {BUCKET.format(c='c')} AS reviews_per_customer, count(*) AS n_customers, min(c) AS sort_order
            FROM (SELECT author_id, count(*) AS c FROM interactions GROUP BY author_id) GROUP BY 1""",
    ),
    "report_product_summary": _with(
        PRODUCT_FEATURES_SQL,
        """SELECT product_id, brand_name, product_name, secondary_category, price_usd, n_reviews, avg_rating,
                  pct_recommended FROM product_features""",
    ),
    "split_leave_last_out": _with(
        SPLIT_SQL,
        """SELECT author_id, product_id, rating, is_recommended, review_date, skin_type, skin_tone,
                  user_review_count, user_skin_type, recency, user_idx, item_idx, split FROM split""",
    ),
    "id_index_tables": _with(
        SPLIT_SQL,
        """SELECT 'user' AS kind, id, idx, n FROM user_ids UNION ALL SELECT 'item', id, idx, n FROM item_ids""",
    ),
    "split_audit": _with(
        SPLIT_SQL,
        """SELECT (SELECT count(*) FROM train) AS train_rows, (SELECT count(*) FROM test) AS test_rows,
                  (SELECT count(*) FROM test WHERE user_skin_type IS NULL) AS test_users_without_segment,
                  (SELECT count(*) FROM test WHERE item_idx NOT IN (SELECT item_idx FROM train))
                    AS test_items_not_in_train""",
    ),
    "split_by_cutoff_date": _with(
        INTERACTIONS_SQL,
        """SELECT author_id, product_id, rating, review_date, user_skin_type, 'train' AS split
           FROM interactions WHERE review_date < DATE '2022-01-01'
           UNION ALL
           SELECT author_id, product_id, rating, review_date, user_skin_type, 'test' FROM (
             SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY review_date ASC, product_id ASC) AS r
             FROM interactions WHERE review_date >= DATE '2022-01-01'
               AND author_id IN (SELECT author_id FROM interactions WHERE review_date < DATE '2022-01-01')
           ) WHERE r = 1""",
    ),
}

# Feed events once each, with UTC day; accepted when the rating is 1 to 5.
FEED_SQL = """
events AS (SELECT DISTINCT * FROM review_feed),
feed_accepted AS (
  SELECT event_id, author_id, product_id, rating, is_recommended,
         CAST(timezone('UTC', review_time) AS DATE) AS review_date, skin_type, skin_tone,
         timezone('UTC', review_time) AS review_time
  FROM events WHERE rating BETWEEN 1 AND 5
)"""

UPSERT_SQL = f"""{INTERACTIONS_SQL},{FEED_SQL},
candidates AS (
  SELECT author_id, product_id, rating, is_recommended, review_date, skin_type, skin_tone,
         0 AS priority, NULL::TIMESTAMP AS review_time, NULL::BIGINT AS event_id, 'files' AS source
  FROM interactions
  UNION ALL
  SELECT author_id, product_id, rating, is_recommended, review_date, skin_type, skin_tone,
         1, review_time, event_id, 'feed'
  FROM feed_accepted
),
merged AS (
  SELECT author_id, product_id, rating, is_recommended, review_date, skin_type, skin_tone, source FROM (
    SELECT *, row_number() OVER (
      PARTITION BY author_id, product_id
      ORDER BY review_date DESC, priority DESC, review_time DESC NULLS LAST, event_id DESC NULLS LAST) AS r
    FROM candidates
  ) WHERE r = 1
)"""

REFERENCE_SQL.update(
    {
        "stream_feed_ingest": _with(FEED_SQL, "SELECT * FROM feed_accepted"),
        "stream_rejected_events": _with(
            FEED_SQL,
            """SELECT event_id, author_id, product_id, rating,
                      CASE WHEN rating IS NULL THEN 'missing_rating' ELSE 'rating_out_of_range' END AS reason
               FROM events WHERE rating IS NULL OR rating < 1 OR rating > 5""",
        ),
        "stream_daily_product_counts": _with(
            FEED_SQL,
            f"""SELECT product_id, review_date AS day, count(*) AS n_reviews,
                       {_mean('sum(rating)', 'count(*)', 3)} AS avg_rating
                FROM feed_accepted GROUP BY 1, 2""",
        ),
        "stream_segment_top_products": _with(
            FEED_SQL,
            """SELECT skin_type, CAST(rank AS INTEGER) AS rank, product_id, n_events FROM (
                 SELECT skin_type, product_id, count(*) AS n_events,
                        row_number() OVER (PARTITION BY skin_type ORDER BY count(*) DESC, product_id ASC) AS rank
                 FROM feed_accepted WHERE skin_type IS NOT NULL GROUP BY 1, 2
               ) WHERE rank <= 10""",
        ),
        "stream_new_reviewers": _with(
            REVIEWS_SQL + "," + FEED_SQL,
            """SELECT author_id, min(review_time) AS first_review_time, count(*) AS n_events
               FROM feed_accepted WHERE author_id NOT IN (SELECT author_id FROM reviews) GROUP BY author_id""",
        ),
        "stream_interactions_upsert": _with(UPSERT_SQL, "SELECT * FROM merged"),
        "refresh_product_features": _with(
            UPSERT_SQL,
            f"""SELECT product_id, count(*) AS n_reviews, {_mean('sum(rating)', 'count(*)', 3)} AS avg_rating,
                       {_mean('sum(is_recommended)', 'count(is_recommended)', 3)} AS pct_recommended
                FROM merged GROUP BY product_id""",
        ),
    }
)

REFERENCE_SQL["segment_product_lift"] = _with(
    INTERACTIONS_SQL,
    """SELECT user_skin_type, product_id, n_reviews,
              round(n_reviews / segment_n, 4) AS segment_share,
              round(item_n / total_n, 4) AS overall_share,
              round((n_reviews / segment_n) / (item_n / total_n), 4) AS lift
       FROM (
         SELECT user_skin_type, product_id, count(*) AS n_reviews,
                sum(count(*)) OVER (PARTITION BY user_skin_type) AS segment_n,
                sum(count(*)) OVER (PARTITION BY product_id) AS item_n,
                sum(count(*)) OVER () AS total_n
         FROM interactions WHERE user_skin_type IS NOT NULL GROUP BY user_skin_type, product_id
       )""",
)

REFERENCE_SQL["also_reviewed_products"] = _with(
    INTERACTIONS_SQL,
    """, reviewers AS (SELECT product_id, count(*) AS n FROM interactions GROUP BY product_id),
       pairs AS (
         SELECT a.product_id, b.product_id AS also_product_id, count(*) AS n_both,
                count(*) FILTER (WHERE a.review_date = b.review_date) AS n_same_day
         FROM interactions a JOIN interactions b ON a.author_id = b.author_id AND a.product_id <> b.product_id
         GROUP BY ALL
       ),
       scored AS (
         SELECT p.*, n_both / (x.n + y.n - n_both) AS score
         FROM pairs p JOIN reviewers x ON x.product_id = p.product_id JOIN reviewers y ON y.product_id = also_product_id
       )
       SELECT product_id, CAST(row_number() OVER best AS INTEGER) AS rank, also_product_id, score, n_both, n_same_day
       FROM scored
       WINDOW best AS (PARTITION BY product_id ORDER BY score DESC, also_product_id)
       QUALIFY row_number() OVER best <= 10""",
)

REFERENCE_SQL["next_products"] = _with(
    INTERACTIONS_SQL,
    """, pairs AS (
         SELECT a.product_id AS x, b.product_id AS y, b.review_date - a.review_date AS days
         FROM interactions a JOIN interactions b ON a.author_id = b.author_id AND a.product_id <> b.product_id
       ),
       reviewers AS (SELECT product_id, count(*) AS n FROM interactions GROUP BY product_id),
       followed AS (
         SELECT x, y, count(*) FILTER (WHERE days BETWEEN 1 AND 7) AS n_next, count(*) AS n_both,
                avg(days) FILTER (WHERE days BETWEEN 1 AND 7) AS avg_days
         FROM pairs GROUP BY x, y
       ),
       scored AS (
         SELECT f.*, n_next / (a.n + b.n - n_both) AS score
         FROM followed f JOIN reviewers a ON a.product_id = x JOIN reviewers b ON b.product_id = y WHERE n_next > 0
       )
       SELECT x AS product_id, CAST(row_number() OVER best AS INTEGER) AS rank, y AS next_product_id, n_next, score, avg_days
       FROM scored WINDOW best AS (PARTITION BY x ORDER BY score DESC, y)
       QUALIFY row_number() OVER best <= 10""",
)

REFERENCE_SQL["point_in_time_features"] = _with(
    REVIEWS_SQL,
    """, daily AS (
         SELECT * FROM reviews QUALIFY row_number() OVER (
           PARTITION BY author_id, product_id, review_date
           ORDER BY rating DESC, is_recommended DESC NULLS LAST, skin_type NULLS LAST, skin_tone NULLS LAST
         ) = 1
       ),
       segments AS (
         SELECT author_id, review_date, skin_type FROM (
         SELECT d.author_id, d.review_date, e.skin_type, count(*) AS n
         FROM (SELECT DISTINCT author_id, review_date FROM daily) d
         JOIN daily e ON e.author_id = d.author_id AND e.review_date < d.review_date AND e.skin_type IS NOT NULL
         GROUP BY ALL)
         QUALIFY row_number() OVER (PARTITION BY author_id, review_date ORDER BY n DESC, skin_type) = 1
       )
       SELECT author_id, product_id, review_date, rating,
              count(*) OVER product AS product_n_before, avg(rating) OVER product AS product_avg_before,
              count(*) OVER author AS author_n_before, avg(rating) OVER author AS author_avg_before,
              skin_type AS skin_type_before
       FROM (SELECT author_id, product_id, review_date, rating FROM daily)
       LEFT JOIN segments USING (author_id, review_date)
       WINDOW product AS (PARTITION BY product_id ORDER BY review_date
                          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
              author AS (PARTITION BY author_id ORDER BY review_date
                         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)""",
)

REFERENCE_SQL["stream_reviewer_sessions"] = _with(
    FEED_SQL,
    """, marked AS (
         SELECT *, review_time - lag(review_time) OVER author > INTERVAL 24 HOUR AS begins
         FROM feed_accepted WINDOW author AS (PARTITION BY author_id ORDER BY review_time, event_id)
       ),
       numbered AS (
         SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY author_id ORDER BY review_time, event_id) AS session
         FROM marked
       )
       SELECT author_id, min(review_time) AS session_start, max(review_time) AS session_end, count(*) AS n_events,
              count(DISTINCT product_id) AS n_products
       FROM numbered GROUP BY author_id, session""",
)

REFERENCE_SQL["search_reviews"] = r"""
WITH texts AS (SELECT DISTINCT review_text FROM review_rows WHERE review_text IS NOT NULL),
split AS (SELECT review_text, list_transform(regexp_extract_all(review_text, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words FROM texts),
totals AS (SELECT count(*) AS n_texts, avg(len(words)) AS mean_length FROM split),
postings AS (
  SELECT review_text, word, len(words) AS length, count(*) AS f
  FROM (SELECT review_text, words, unnest(words) AS word FROM split) GROUP BY ALL
),
held AS (SELECT word, count(*) AS n FROM postings GROUP BY word),
asked AS (
  SELECT DISTINCT brand_name, lower(unnest(regexp_extract_all(brand_name, '[\p{L}\p{Nd}]+'))) AS word
  FROM product_catalog WHERE brand_name IS NOT NULL
),
scored AS (
  SELECT brand_name, review_text,
         round(sum(ln(1 + (n_texts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)), 6) AS score
  FROM asked JOIN postings USING (word) JOIN held USING (word), totals GROUP BY ALL
)
SELECT brand_name, CAST(row_number() OVER best AS INTEGER) AS rank, review_text, score,
       count(*) OVER (PARTITION BY brand_name) AS n_found
FROM scored WINDOW best AS (PARTITION BY brand_name ORDER BY score DESC, review_text)
QUALIFY row_number() OVER best <= 10"""


# Different ingredients of each product, over all its listings.
INGREDIENTS_SQL = r"""
ingredients AS (
  SELECT DISTINCT product_id, ingredient FROM (
    SELECT product_id, regexp_replace(lower(part), '^[\s\p{Z},.]+|[\s\p{Z},.]+$', '', 'g') AS ingredient
    FROM (SELECT product_id, unnest(string_split_regex(ingredients, ',[\s\p{Z}]+')) AS part FROM product_catalog)
  ) WHERE ingredient <> ''
)"""

REFERENCE_SQL["ingredient_ratings_by_skin_type"] = _with(
    INTERACTIONS_SQL + "," + INGREDIENTS_SQL,
    """, reviewed AS (
         SELECT author_id, product_id, user_skin_type, rating FROM interactions
         WHERE user_skin_type IS NOT NULL AND product_id IN (SELECT product_id FROM ingredients)
       )
       SELECT a.user_skin_type, a.ingredient, a.n_products, a.n_reviews, a.avg_rating,
              (SELECT avg(r.rating) FROM reviewed r
               WHERE r.user_skin_type = a.user_skin_type AND NOT EXISTS (
                 SELECT 1 FROM ingredients i WHERE i.product_id = r.product_id AND i.ingredient = a.ingredient
               )) AS avg_rating_without
       FROM (
         SELECT user_skin_type, ingredient, count(DISTINCT product_id) AS n_products, count(*) AS n_reviews,
                avg(rating) AS avg_rating
         FROM reviewed JOIN ingredients USING (product_id) GROUP BY ALL
       ) a""",
)

REFERENCE_SQL["cheaper_alternatives"] = _with(
    PRODUCTS_SQL + "," + INGREDIENTS_SQL,
    """, prices AS (SELECT product_id, min(price_usd) AS price FROM products WHERE isfinite(price_usd) GROUP BY product_id),
       categories AS (
         SELECT DISTINCT product_id, primary_category, secondary_category FROM products
         WHERE primary_category IS NOT NULL AND secondary_category IS NOT NULL
       ),
       sizes AS (SELECT product_id, count(*) AS n FROM ingredients GROUP BY product_id),
       shared AS (
         SELECT a.product_id AS x, b.product_id AS y, count(*) AS n_both
         FROM ingredients a JOIN ingredients b USING (ingredient) GROUP BY ALL
       ),
       near AS (
         SELECT DISTINCT a.product_id AS x, b.product_id AS y
         FROM categories a JOIN categories b USING (primary_category, secondary_category)
       )
       SELECT x AS product_id, CAST(row_number() OVER best AS INTEGER) AS rank, y AS alternative_id, likeness,
              round(px - py, 2) AS saving
       FROM (
         SELECT x, y, n_both / (a.n + b.n - n_both) AS likeness, p.price AS px, q.price AS py
         FROM shared JOIN near USING (x, y) JOIN sizes a ON a.product_id = x JOIN sizes b ON b.product_id = y
         JOIN prices p ON p.product_id = x JOIN prices q ON q.product_id = y WHERE q.price < p.price
       )
       WINDOW best AS (PARTITION BY x ORDER BY likeness DESC, py, y)
       QUALIFY row_number() OVER best <= 10""",
)

REFERENCE_SQL["complaint_words"] = f"""
WITH kept AS (
  SELECT DISTINCT author_id, product_id, {_decimal('is_recommended')} AS flag, review_text FROM review_rows
  WHERE author_id IS NOT NULL AND product_id IS NOT NULL AND {_whole('rating')} IS NOT NULL
    AND {_day('submission_time')} IS NOT NULL AND {_decimal('is_recommended')} IN (0, 1) AND review_text IS NOT NULL
),
totals AS (
  SELECT product_id, count(*) FILTER (WHERE flag = 0) AS all_against, count(*) FILTER (WHERE flag = 1) AS all_for
  FROM kept GROUP BY product_id
),
words AS (
  SELECT product_id, flag,
         unnest(list_distinct(list_transform(regexp_extract_all(review_text, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)))) AS word
  FROM kept
),
counts AS (
  SELECT product_id, word, count(*) FILTER (WHERE flag = 0) AS n_against, count(*) FILTER (WHERE flag = 1) AS n_for
  FROM words GROUP BY ALL
),
scored AS (
  SELECT *, n_against * all_for - n_for * all_against AS lead
  FROM counts JOIN totals USING (product_id) WHERE all_against > 0 AND all_for > 0
)
SELECT product_id, CAST(row_number() OVER best AS INTEGER) AS rank, word, lead / (all_against * all_for) AS score, n_against, n_for
FROM scored WHERE lead > 0
WINDOW best AS (PARTITION BY product_id ORDER BY lead DESC, n_against DESC, word)
QUALIFY row_number() OVER best <= 10"""


def _figures(table: str) -> str:
    """Published counts and means over one state of the interactions."""
    mean = _mean("sum(rating)", "count(*)", 3)
    return f"""
  SELECT 'reviews_by_month' AS output, NULL AS skin_type, strftime(date_trunc('month', review_date), '%Y-%m-%d') AS item,
         count(*) AS n, {mean} AS mean FROM {table} GROUP BY item
  UNION ALL SELECT 'rating_distribution', NULL, CAST(rating AS VARCHAR), count(*), NULL FROM {table} GROUP BY rating
  UNION ALL SELECT 'customer_activity', NULL, {BUCKET.format(c='n')}, count(*), NULL
            FROM (SELECT count(*) AS n FROM {table} GROUP BY author_id) GROUP BY 3
  UNION ALL SELECT 'product_summary', NULL, product_id, count(*), {mean} FROM {table} GROUP BY product_id
  UNION ALL SELECT 'product_skin_stats', user_skin_type, product_id, count(*), {mean}
            FROM {table} WHERE user_skin_type IS NOT NULL GROUP BY user_skin_type, product_id"""


REFERENCE_SQL["refresh_reports_from_feed"] = _with(
    UPSERT_SQL,
    f""", new_votes AS (
         SELECT author_id, skin_type, count(*) AS votes FROM merged WHERE skin_type IS NOT NULL GROUP BY ALL
       ),
       new_modal AS (
         SELECT author_id, skin_type AS user_skin_type FROM new_votes
         QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY votes DESC, skin_type) = 1
       ),
       renewed AS (SELECT m.*, n.user_skin_type FROM merged m LEFT JOIN new_modal n USING (author_id)),
       old AS ({_figures('interactions')}),
       new AS ({_figures('renewed')})
       SELECT k.output, k.skin_type, k.item, coalesce(old.n, 0) AS n_before, coalesce(new.n, 0) AS n_after,
              old.mean AS avg_before, new.mean AS avg_after
       FROM (SELECT output, skin_type, item FROM old UNION SELECT output, skin_type, item FROM new) k
       LEFT JOIN old ON old.output = k.output AND old.item = k.item AND old.skin_type IS NOT DISTINCT FROM k.skin_type
       LEFT JOIN new ON new.output = k.output AND new.item = k.item AND new.skin_type IS NOT DISTINCT FROM k.skin_type
       WHERE old.n IS DISTINCT FROM new.n OR old.mean IS DISTINCT FROM new.mean""",
)
