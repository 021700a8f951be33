"""Oracle SQL (DuckDB dialect) for the till log analyses.

Each constant states, over the raw tables registered as views under their
own names, what one analysis in ``log_queries`` returns.  They are written
independently of the Spark operators (pairs come from a self-join on
position, not from array generators) and serve as test oracles.
"""

# Baskets: one per distinct (source_path, line_no) with a non-empty line;
# fields split at commas after dropping trailing commas; month = first two
# dash fields of the date once trailing dashes are gone.
LOG_BASKETS_CTE = r"""
WITH log_lines AS (
  SELECT source_path, line_no, any_value(value) AS value
  FROM till_log GROUP BY source_path, line_no
),
log_fields AS (
  SELECT source_path, line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM log_lines WHERE value <> ''
),
log_dates AS (
  SELECT source_path, line_no, f[1] AS date_text,
         string_split(regexp_replace(f[1], '-+$', ''), '-') AS d, f[2:] AS items
  FROM log_fields
),
baskets AS (
  SELECT source_path, line_no, date_text,
         CASE WHEN len(d) >= 2 THEN d[1] || '-' || d[2] END AS month, items
  FROM log_dates
),
occurrences AS (
  SELECT source_path, line_no, month,
         unnest(range(0, len(items))) AS pos, unnest(items) AS item
  FROM baskets
),
pairs AS (
  SELECT a.source_path, a.line_no, a.month, a.pos AS i, b.pos AS j,
         a.item AS antecedent, b.item AS consequent
  FROM occurrences a JOIN occurrences b
    ON a.source_path = b.source_path AND a.line_no = b.line_no AND a.pos < b.pos
),
basket_sets AS (
  SELECT DISTINCT source_path, line_no, item FROM occurrences
),
set_pairs AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*) AS pair_count
  FROM basket_sets a JOIN basket_sets b
    ON a.source_path = b.source_path AND a.line_no = b.line_no AND a.item <> b.item
  GROUP BY 1, 2
),
holding AS (
  SELECT item, count(*) AS basket_count FROM basket_sets GROUP BY item
),
n_baskets AS (SELECT count(*) AS n FROM baskets),
n_items AS (SELECT count(*) AS n FROM occurrences),
item_count_t AS (SELECT item, count(*) AS item_count FROM occurrences GROUP BY item),
pair_count_t AS (SELECT antecedent, consequent, count(*) AS pair_count FROM pairs GROUP BY 1, 2),
monthly_t AS (
  SELECT month, item, count(*) AS item_count FROM occurrences WHERE month IS NOT NULL GROUP BY 1, 2
),
set_rules AS (
  SELECT p.antecedent, p.consequent, p.pair_count, h.basket_count AS antecedent_count,
         p.pair_count / (SELECT n FROM n_baskets) * 100 AS support_pct,
         p.pair_count / h.basket_count * 100 AS confidence_pct
  FROM set_pairs p JOIN holding h ON h.item = p.antecedent
)
"""

SCAN_BASKET_TEXT_SQL = """
SELECT source_path, line_no, any_value(value) AS value FROM till_log GROUP BY source_path, line_no
"""

PARSE_BASKETS_SQL = LOG_BASKETS_CTE + "SELECT source_path, line_no, date_text, month, items FROM baskets"

MONTH_KEY_SQL = LOG_BASKETS_CTE + """
SELECT date_text, any_value(month) AS month, count(*) AS lines FROM baskets GROUP BY date_text
"""

EXPLODE_ITEMS_SQL = LOG_BASKETS_CTE + """
SELECT source_path, line_no, CAST(pos AS INTEGER) AS pos, item FROM occurrences
"""

MONTHLY_ITEM_ROWS_SQL = LOG_BASKETS_CTE + "SELECT month, item FROM occurrences WHERE month IS NOT NULL"

ITEM_PAIRS_SQL = LOG_BASKETS_CTE + """
SELECT source_path, line_no, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, antecedent, consequent FROM pairs
"""

TAGGED_ROWS_SQL = LOG_BASKETS_CTE + """
SELECT 'fq' AS kind, item AS antecedent, CAST(NULL AS VARCHAR) AS consequent FROM occurrences
UNION ALL
SELECT 'rule', antecedent, consequent FROM pairs
"""

FILTER_BY_KIND_SQL = LOG_BASKETS_CTE + "SELECT 'rule' AS kind, antecedent, consequent FROM pairs"

SQL_ITEM_NAMES_SQL = LOG_BASKETS_CTE + "SELECT item AS name FROM occurrences"

BASKET_COUNT_SQL = LOG_BASKETS_CTE + "SELECT count(*) AS baskets FROM baskets"

TOTAL_ITEM_COUNT_SQL = LOG_BASKETS_CTE + "SELECT count(*) AS total FROM occurrences"

BASKET_SIZE_DISTRIBUTION_SQL = LOG_BASKETS_CTE + """
SELECT CAST(len(items) AS INTEGER) AS basket_size, count(*) AS baskets,
       CAST(count(*) * len(items) * (len(items) - 1) / 2 AS BIGINT) AS pairs
FROM baskets GROUP BY len(items)
"""

MONTHLY_BASKET_STATS_SQL = LOG_BASKETS_CTE + """
SELECT b.month, count(*) AS baskets, CAST(sum(len(items)) AS BIGINT) AS item_occurrences,
       (SELECT count(DISTINCT o.item) FROM occurrences o WHERE o.month = b.month) AS distinct_items,
       CAST(max(len(items)) AS INTEGER) AS max_basket_size
FROM baskets b WHERE b.month IS NOT NULL GROUP BY b.month
"""

MONTHLY_ITEM_COUNTS_SQL = LOG_BASKETS_CTE + "SELECT month, item, item_count FROM monthly_t"

ITEM_COUNTS_SQL = LOG_BASKETS_CTE + "SELECT item, item_count FROM item_count_t"

REPORT_LINES_SQL = LOG_BASKETS_CTE + """
SELECT month || '-' || item || ': ' || CAST(item_count AS VARCHAR) AS line FROM monthly_t
"""

MOST_SOLD_PER_MONTH_SQL = LOG_BASKETS_CTE + """
SELECT month, item, item_count, rnk AS rank FROM (
  SELECT m.*, 1 + (SELECT count(*) FROM monthly_t o WHERE o.month = m.month AND o.item_count > m.item_count) AS rnk
  FROM monthly_t m) WHERE rnk <= 1
"""

PRICE_CATALOG_SQL = "SELECT item, price FROM price_list"

PRICED_ITEMS_SQL = LOG_BASKETS_CTE + """
SELECT o.month, o.item, p.price FROM occurrences o LEFT JOIN price_list p ON p.item = o.item
WHERE o.month IS NOT NULL
"""

MONTHLY_ITEM_REVENUE_SQL = LOG_BASKETS_CTE + """
SELECT m.month, m.item, m.item_count, p.price, m.item_count * p.price AS revenue
FROM monthly_t m LEFT JOIN price_list p ON p.item = m.item
"""

MONTHLY_SALES_SUMMARY_SQL = LOG_BASKETS_CTE + """
SELECT m.month, m.item, m.item_count, m.item_count * p.price AS revenue,
       m.item_count = max(m.item_count) OVER (PARTITION BY m.month) AS is_best_seller
FROM monthly_t m LEFT JOIN price_list p ON p.item = m.item
"""

TOTAL_REVENUE_PER_ITEM_SQL = LOG_BASKETS_CTE + """
SELECT c.item, c.item_count, p.price, c.item_count * p.price AS revenue
FROM item_count_t c LEFT JOIN price_list p ON p.item = c.item
"""

TOP_REVENUE_ITEM_PER_MONTH_SQL = LOG_BASKETS_CTE + """
SELECT month, item, item_count, revenue FROM (
  SELECT m.month, m.item, m.item_count, m.item_count * p.price AS revenue,
         max(m.item_count * p.price) OVER (PARTITION BY m.month) AS top
  FROM monthly_t m JOIN price_list p ON p.item = m.item) WHERE revenue = top
"""

PAIR_COUNTS_SQL = LOG_BASKETS_CTE + "SELECT antecedent, consequent, pair_count FROM pair_count_t"

PAIRS_WITH_ANTECEDENT_COUNT_SQL = LOG_BASKETS_CTE + """
SELECT p.antecedent, p.consequent, p.pair_count, c.item_count AS antecedent_count
FROM pair_count_t p JOIN item_count_t c ON c.item = p.antecedent
"""

PAIRS_WITH_TOTAL_SQL = LOG_BASKETS_CTE + """
SELECT antecedent, consequent, pair_count, (SELECT n FROM n_items) AS total FROM pair_count_t
"""

SUPPORT_BY_BASKETS_SQL = LOG_BASKETS_CTE + """
SELECT antecedent, consequent, pair_count, pair_count / (SELECT n FROM n_baskets) * 100 AS support_pct
FROM pair_count_t
"""

SUPPORT_BY_ITEMS_SQL = LOG_BASKETS_CTE + """
SELECT antecedent, consequent, pair_count, pair_count / (SELECT n FROM n_items) * 100 AS support_pct
FROM pair_count_t
"""

RULE_CONFIDENCE_SQL = LOG_BASKETS_CTE + """
SELECT p.antecedent, p.consequent, p.pair_count, c.item_count AS antecedent_count,
       p.pair_count / c.item_count * 100 AS confidence_pct
FROM pair_count_t p JOIN item_count_t c ON c.item = p.antecedent
"""

ASSOCIATION_RULES_SQL = LOG_BASKETS_CTE + """
SELECT p.antecedent, p.consequent, p.pair_count, c.item_count AS antecedent_count,
       p.pair_count / (SELECT n FROM n_baskets) * 100 AS support_pct,
       p.pair_count / c.item_count * 100 AS confidence_pct
FROM pair_count_t p JOIN item_count_t c ON c.item = p.antecedent
"""

PREVIEW_SQL = ASSOCIATION_RULES_SQL + " ORDER BY pair_count DESC, antecedent, consequent LIMIT 20"

ITEM_AND_PAIR_COUNTS_SQL = LOG_BASKETS_CTE + """
SELECT 'fq' AS kind, item AS antecedent, CAST(NULL AS VARCHAR) AS consequent, item_count AS frequency,
       CAST(NULL AS DOUBLE) AS support_pct
FROM item_count_t
UNION ALL
SELECT 'rule', antecedent, consequent, pair_count, pair_count / (SELECT n FROM n_baskets) * 100
FROM pair_count_t
"""

RULES_PER_MONTH_SQL = LOG_BASKETS_CTE + """
SELECT p.month, p.antecedent, p.consequent, p.pair_count, a.antecedent_count,
       p.pair_count / b.baskets * 100 AS support_pct,
       p.pair_count / a.antecedent_count * 100 AS confidence_pct
FROM (SELECT month, antecedent, consequent, count(*) AS pair_count FROM pairs
      WHERE month IS NOT NULL GROUP BY 1, 2, 3) p
JOIN (SELECT month, item, count(*) AS antecedent_count FROM occurrences
      WHERE month IS NOT NULL GROUP BY 1, 2) a ON a.month = p.month AND a.item = p.antecedent
JOIN (SELECT month, count(*) AS baskets FROM baskets WHERE month IS NOT NULL GROUP BY 1) b
  ON b.month = p.month
"""

ASSOCIATION_RULES_SET_SQL = LOG_BASKETS_CTE + "SELECT * FROM set_rules"

ASSOCIATION_RULES_WITH_LIFT_SQL = LOG_BASKETS_CTE + """
SELECT r.antecedent, r.consequent, r.pair_count, r.antecedent_count, h.basket_count AS consequent_count,
       r.support_pct, r.confidence_pct,
       r.pair_count * (SELECT n FROM n_baskets) / (r.antecedent_count * h.basket_count) AS lift
FROM set_rules r JOIN holding h ON h.item = r.consequent
"""

FILTERED_RULES_SQL = LOG_BASKETS_CTE + """
SELECT * FROM set_rules WHERE support_pct >= 0.1 AND confidence_pct >= 20
"""

TOP_RULES_PER_ANTECEDENT_SQL = LOG_BASKETS_CTE + """
SELECT antecedent, consequent, pair_count, confidence_pct, rnk AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY antecedent ORDER BY pair_count DESC) AS rnk FROM set_rules
) WHERE rnk <= 5
"""

MALFORMED_LINE_QUARANTINE_SQL = r"""
WITH l AS (SELECT source_path, line_no, any_value(value) AS value FROM till_log GROUP BY 1, 2),
d AS (SELECT *, string_split(regexp_replace(string_split(regexp_replace(value, ',+$', ''), ',')[1], '-+$', ''), '-') AS p FROM l)
SELECT source_path, line_no, value, CASE WHEN value = '' THEN 'empty' ELSE 'no_month' END AS reason
FROM d WHERE value = '' OR len(p) < 2
"""

INVALID_DATE_LINES_SQL = LOG_BASKETS_CTE + r"""
SELECT source_path, line_no, date_text, month FROM baskets
WHERE NOT regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
   OR try_strptime(date_text, '%Y-%m-%d') IS NULL
"""

DUPLICATE_LINE_REPORT_SQL = r"""
WITH d AS (SELECT DISTINCT source_path, line_no, value FROM till_log),
c AS (SELECT source_path AS copy_path, left(source_path, length(source_path) - 8) || '.log' AS base
      FROM d WHERE suffix(source_path, ' (1).log') GROUP BY 1),
same AS (
  SELECT c.copy_path FROM c
  WHERE EXISTS (SELECT 1 FROM d WHERE d.source_path = c.base)
    AND NOT EXISTS (
      (SELECT line_no, value FROM d WHERE d.source_path = c.copy_path)
      EXCEPT (SELECT line_no, value FROM d WHERE d.source_path = c.base))
    AND NOT EXISTS (
      (SELECT line_no, value FROM d WHERE d.source_path = c.base)
      EXCEPT (SELECT line_no, value FROM d WHERE d.source_path = c.copy_path))
)
SELECT 'reloaded' AS kind, source_path, line_no, count(*) AS copies FROM till_log
GROUP BY source_path, line_no HAVING count(*) > 1
UNION ALL
SELECT 'copied_file', copy_path, CAST(NULL AS BIGINT), CAST(2 AS BIGINT) FROM same
"""

# Cleaned spelling: outer white space and U+FEFF removed, NFC, lower case.
CLEAN_ITEM = "lower(nfc_normalize(trim({x}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(65279))))"

ITEM_SPELLING_VARIANTS_SQL = LOG_BASKETS_CTE + f"""
, c AS (SELECT {CLEAN_ITEM.format(x="item")} AS cleaned, item, item_count FROM item_count_t)
SELECT cleaned, item, item_count FROM c
WHERE cleaned IN (SELECT cleaned FROM c GROUP BY cleaned HAVING count(*) >= 2)
"""

UNPRICED_ITEMS_REPORT_SQL = LOG_BASKETS_CTE + f"""
, u AS (SELECT item, item_count, {CLEAN_ITEM.format(x="item")} AS cleaned FROM item_count_t
        WHERE item NOT IN (SELECT item FROM price_list))
SELECT u.item, u.item_count, u.cleaned, p.price AS cleaned_price
FROM u LEFT JOIN price_list p ON p.item = u.cleaned
"""

NORMALIZED_MONTHLY_ITEM_COUNTS_SQL = LOG_BASKETS_CTE + f"""
, nb AS (
  SELECT regexp_extract(trim(date_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(65279)),
                        '^([0-9]{{4}})-([0-9]{{1,2}})-', ['y', 'm']) AS ym, items
  FROM baskets
),
no AS (
  SELECT ym.y || '-' || CAST(CAST(ym.m AS INTEGER) AS VARCHAR) AS month, unnest(items) AS raw
  FROM nb WHERE ym.y <> ''
)
SELECT month, {CLEAN_ITEM.format(x="raw")} AS item, count(*) AS item_count FROM no
WHERE {CLEAN_ITEM.format(x="raw")} <> ''
GROUP BY 1, 2
"""

_REPORT_LINE = "CASE WHEN NOT regexp_matches({k}, '[\\r\\n]') THEN {k} || chr(9) || CAST({v} AS VARCHAR) END"

MONTHLY_ITEM_COUNT_JOB_SQL = LOG_BASKETS_CTE + f"""
SELECT month, item, item_count, {_REPORT_LINE.format(k="(month || '-' || item)", v="item_count")} AS report_line
FROM monthly_t
"""

BEST_SELLER_REPORT_JOB_SQL = LOG_BASKETS_CTE + f"""
SELECT month, item, item_count, {_REPORT_LINE.format(k="(month || '-' || item)", v="item_count")} AS report_line
FROM (SELECT *, max(item_count) OVER (PARTITION BY month) AS top FROM monthly_t) WHERE item_count = top
"""

MONTHLY_REVENUE_JOB_SQL = LOG_BASKETS_CTE + f"""
SELECT m.month, m.item, m.item_count * p.price AS revenue,
       {_REPORT_LINE.format(k="(m.month || '-' || m.item)", v="m.item_count * p.price")} AS report_line
FROM monthly_t m JOIN price_list p ON p.item = m.item
"""

WRITE_KV_REPORT_SQL = LOG_BASKETS_CTE + """
SELECT item || chr(9) || CAST(item_count AS VARCHAR) AS line FROM item_count_t
WHERE NOT regexp_matches(item, '[\\r\\n]')
"""

SORTED_REPORT_SQL = LOG_BASKETS_CTE + """
SELECT row_number() OVER (ORDER BY encode(month || '-' || item)) AS position,
       month || '-' || item AS key, item_count AS value
FROM monthly_t
"""

SPARK_MONTHLY_COUNTS_JOB_SQL = LOG_BASKETS_CTE + """
SELECT month, item, item_count, month || '-' || item || ': ' || CAST(item_count AS VARCHAR) AS line FROM monthly_t
"""

SPARK_RULE_REPORT_JOB_SQL = LOG_BASKETS_CTE + """
SELECT p.antecedent, p.consequent, p.pair_count, c.item_count AS antecedent_count,
       p.pair_count / (SELECT n FROM n_items) * 100 AS support_pct,
       p.pair_count / c.item_count * 100 AS confidence_pct
FROM pair_count_t p JOIN item_count_t c ON c.item = p.antecedent
"""

SCAN_MULTI_PATH_SQL = """
WITH l AS (SELECT source_path, line_no, any_value(value) AS value FROM till_log GROUP BY 1, 2),
args AS (SELECT * FROM (VALUES ('tills/s001/'), ('tills/s001/2024-'), ('tills/s002/')) t(path_arg))
SELECT a.path_arg, l.source_path, l.line_no, l.value FROM l JOIN args a ON starts_with(l.source_path, a.path_arg)
"""

# Saved report lines split at the last TAB, pair numbers at the last dash.
SAVED_COUNTS_CTE = r"""
WITH rl AS (SELECT DISTINCT ON (report_path, line_no) * FROM count_reports),
kv AS (
  SELECT report_path, line_no, regexp_extract(report_path, '^(.*)/[^/]*$', 1) AS run,
         regexp_extract(value, '^(.*)\t[^\t]*$', 1) AS k, regexp_extract(value, '\t([^\t]*)$', 1) AS v,
         strpos(value, chr(9)) > 0 AS has_tab
  FROM rl
),
parsed AS (
  SELECT report_path, line_no, run, 'fq' AS kind, k[4:] AS antecedent, CAST(NULL AS VARCHAR) AS consequent,
         CAST(v AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS support_pct
  FROM kv WHERE has_tab AND starts_with(k, 'fq:') AND regexp_full_match(v, '[+-]?[0-9]+')
  UNION ALL
  SELECT report_path, line_no, run, 'rule', split_part(k[6:], ',', 1),
         k[6 + strpos(k[6:], ','):],
         CAST(CAST(regexp_extract(v, '-([^-]*)$', 1) AS DOUBLE) AS BIGINT),
         CAST(regexp_extract(v, '^(.*)-[^-]*$', 1) AS DOUBLE)
  FROM kv WHERE has_tab AND starts_with(k, 'rule:') AND strpos(k[6:], ',') > 0
    AND regexp_full_match(regexp_extract(v, '^(.*)-[^-]*$', 1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(regexp_extract(v, '-([^-]*)$', 1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
"""

READ_SAVED_COUNTS_SQL = SAVED_COUNTS_CTE + "SELECT * FROM parsed"

CONFIDENCE_FROM_SAVED_COUNTS_SQL = SAVED_COUNTS_CTE + """
SELECT r.run, r.antecedent, r.consequent, r.count AS pair_count, f.count AS antecedent_count,
       r.count / f.count AS confidence
FROM parsed r JOIN parsed f ON f.run = r.run AND f.kind = 'fq' AND f.antecedent = r.antecedent
WHERE r.kind = 'rule'
"""

SAVED_REPORT_CONFIDENCE_JOB_SQL = CONFIDENCE_FROM_SAVED_COUNTS_SQL

BASKET_TABLE_LOAD_JOB_SQL = LOG_BASKETS_CTE + r"""
SELECT source_path, line_no, date_text, month,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS sale_date,
       items
FROM baskets WHERE month IS NOT NULL
"""

MONTHLY_COUNTS_MERGE_JOB_SQL = MONTHLY_ITEM_COUNTS_SQL

MONTHLY_PAIR_LIFT_SQL = LOG_BASKETS_CTE + """
, ms AS (SELECT DISTINCT source_path, line_no, month, item FROM occurrences WHERE month IS NOT NULL),
mp AS (
  SELECT a.month, a.item AS antecedent, b.item AS consequent, count(*) AS pair_count
  FROM ms a JOIN ms b ON a.source_path = b.source_path AND a.line_no = b.line_no AND a.item <> b.item
  GROUP BY 1, 2, 3
),
mh AS (SELECT month, item, count(*) AS n FROM ms GROUP BY 1, 2),
mb AS (SELECT month, count(*) AS n FROM baskets WHERE month IS NOT NULL GROUP BY 1)
SELECT p.month, p.antecedent, p.consequent, p.pair_count, ha.n AS antecedent_count, hc.n AS consequent_count,
       p.pair_count / b.n * 100 AS support_pct, p.pair_count / ha.n * 100 AS confidence_pct,
       p.pair_count * b.n / (ha.n * hc.n) AS lift
FROM mp p JOIN mh ha ON ha.month = p.month AND ha.item = p.antecedent
JOIN mh hc ON hc.month = p.month AND hc.item = p.consequent
JOIN mb b ON b.month = p.month
"""

STORE_MONTHLY_ITEM_COUNTS_SQL = LOG_BASKETS_CTE + """
SELECT string_split(source_path, '/')[2] AS store, month, item, count(*) AS item_count
FROM occurrences WHERE month IS NOT NULL GROUP BY 1, 2, 3
"""

POSITIONAL_RULES_FROM_BASKETS_TABLE_SQL = """
WITH b AS (
    SELECT row_number() OVER () AS k, list_filter(items, lambda x: x IS NOT NULL) AS items FROM stored_baskets
), o AS (
    SELECT k, unnest(items) AS item, unnest(range(len(items))) AS i FROM b
), f AS (
    SELECT item, count(*) AS n FROM o GROUP BY item
), p AS (
    SELECT x.item AS antecedent, y.item AS consequent, count(*) AS n FROM o x JOIN o y ON x.k = y.k AND x.i < y.i GROUP BY ALL
)
SELECT antecedent, consequent, p.n AS pair_count, f.n AS antecedent_count,
       p.n / (SELECT count(*) FROM b) * 100.0 AS support_pct, p.n / f.n * 100.0 AS confidence_pct
FROM p JOIN f ON f.item = p.antecedent
"""

# Each line once, without copied files; the outer marks and carriage returns off.
LOG_CONSOLIDATION_JOB_SQL = f"""
SELECT line FROM (
  SELECT regexp_replace(regexp_replace(value, '^\\x{{FEFF}}+', ''), '\\r+$', '') AS line
  FROM (SELECT DISTINCT source_path, line_no, value FROM till_log)
  WHERE source_path NOT IN (SELECT source_path FROM ({DUPLICATE_LINE_REPORT_SQL}) WHERE kind = 'copied_file')
) WHERE line <> '' AND NOT regexp_matches(line, '[\\r\\n]')
"""

MISSING_TILL_LOGS_SQL = r"""
WITH paths AS (SELECT DISTINCT source_path AS p FROM till_log),
files AS (
  SELECT DISTINCT split_part(p, '/', 2) AS store,
         regexp_replace(regexp_replace(split_part(p, '/', 4), '\.log$', ''), ' \(1\)$', '') AS till,
         CAST(split_part(p, '/', 3) || '-01' AS DATE) AS m
  FROM paths WHERE regexp_full_match(p, 'tills/[^/]+/[0-9]{4}-(0[1-9]|1[0-2])/[^/]+\.log')
),
spans AS (SELECT store, till, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM files GROUP BY 1, 2),
numbers AS (SELECT source_path, unnest(range(1, max(line_no) + 1)) AS n FROM till_log GROUP BY 1),
absent AS (
  SELECT source_path, n, n - row_number() OVER (PARTITION BY source_path ORDER BY n) AS island
  FROM numbers WHERE (source_path, n) NOT IN (SELECT (source_path, line_no) FROM till_log)
)
SELECT 'missing_file' AS kind, 'tills/' || store || '/' || strftime(s.m, '%Y-%m') || '/' || till || '.log' AS source_path,
       CAST(NULL AS BIGINT) AS first_line, CAST(NULL AS BIGINT) AS last_line
FROM spans s WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.store = s.store AND f.till = s.till AND f.m = s.m)
UNION ALL
SELECT 'missing_lines', source_path, min(n), max(n) FROM absent GROUP BY source_path, island
"""

MERGED_RULE_REPORT_JOB_SQL = SAVED_COUNTS_CTE + """
, own AS (SELECT run, antecedent AS item, count FROM parsed WHERE kind = 'fq'),
needed AS (
  SELECT run, antecedent AS item FROM parsed WHERE kind = 'rule' UNION SELECT run, consequent FROM parsed WHERE kind = 'rule'
),
lost AS (SELECT DISTINCT run FROM needed n WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.run = n.run AND o.item = n.item)),
items AS (SELECT item, sum(count) AS n FROM own WHERE run NOT IN (SELECT run FROM lost) GROUP BY 1),
rules AS (
  SELECT antecedent, consequent, sum(count) AS n, count(DISTINCT run) AS runs
  FROM parsed WHERE kind = 'rule' AND run NOT IN (SELECT run FROM lost) GROUP BY 1, 2
)
SELECT antecedent, consequent, CAST(rules.n AS BIGINT) AS pair_count, CAST(items.n AS BIGINT) AS antecedent_count,
       runs AS run_count, CASE WHEN items.n <> 0 THEN rules.n / items.n END AS confidence
FROM rules JOIN items ON item = antecedent
"""
