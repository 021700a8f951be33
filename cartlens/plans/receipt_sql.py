"""Oracle SQL (DuckDB dialect) for the receipt analyses; see ``log_sql``."""

from cartlens.plans.log_sql import CLEAN_ITEM, DUPLICATE_LINE_REPORT_SQL, LOG_BASKETS_CTE

RECEIPT_BASKETS_CTE = r"""
WITH receipt_line_ids AS (
  SELECT DISTINCT receipt_id, line_no, item FROM receipt_lines
),
receipt_heads AS (
  SELECT receipt_id, min(store_code) AS store_code, min(sold_at) AS sold_at
  FROM receipt_lines GROUP BY receipt_id
),
receipt_items AS (
  SELECT receipt_id,
         list(item ORDER BY line_no, encode(item)) FILTER (WHERE item IS NOT NULL) AS items
  FROM receipt_line_ids GROUP BY receipt_id
),
receipt_baskets AS (
  SELECT h.receipt_id, h.store_code, h.sold_at,
         CAST(year(h.sold_at) AS VARCHAR) || '-' || CAST(month(h.sold_at) AS VARCHAR) AS month,
         coalesce(i.items, []) AS items
  FROM receipt_heads h LEFT JOIN receipt_items i USING (receipt_id)
),
receipt_sets AS (
  SELECT DISTINCT receipt_id, unnest(items) AS item FROM receipt_baskets
),
receipt_holding AS (SELECT item, count(*) AS basket_count FROM receipt_sets GROUP BY item),
receipt_set_rules AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*) AS pair_count
  FROM receipt_sets a JOIN receipt_sets b ON a.receipt_id = b.receipt_id AND a.item <> b.item
  GROUP BY 1, 2
)
"""

RECEIPT_LINE_DEDUP_SQL = """
SELECT receipt_id, line_no, item, f.s AS store_code, f.t AS sold_at, first_loaded_at, copies FROM (
  SELECT receipt_id, line_no, item,
         arg_min({'s': store_code, 't': sold_at}, (loaded_at, store_code IS NULL, store_code)) AS f,
         min(loaded_at) AS first_loaded_at, count(*) AS copies
  FROM receipt_lines GROUP BY receipt_id, line_no, item)
"""

LATE_LINE_REPORT_SQL = f"""
SELECT receipt_id, line_no, item, sold_at, first_loaded_at,
       CAST(floor((epoch_us(first_loaded_at) - epoch_us(sold_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM ({RECEIPT_LINE_DEDUP_SQL})
WHERE epoch_us(first_loaded_at) - epoch_us(sold_at) > 86400000000
"""

RECEIPT_BASKET_LOAD_JOB_SQL = RECEIPT_BASKETS_CTE + """
SELECT receipt_id, store_code, sold_at, month, items FROM receipt_baskets
"""

RECEIPT_ASSOCIATION_RULES_SQL = RECEIPT_BASKETS_CTE + """
SELECT r.antecedent, r.consequent, r.pair_count, h.basket_count AS antecedent_count,
       r.pair_count / (SELECT count(*) FROM receipt_baskets) * 100 AS support_pct,
       r.pair_count / h.basket_count * 100 AS confidence_pct
FROM receipt_set_rules r JOIN receipt_holding h ON h.item = r.antecedent
"""

BASKET_TEXT_EXPORT_SQL = RECEIPT_BASKETS_CTE + """
SELECT receipt_id,
       array_to_string(list_prepend(
         CAST(year(sold_at) AS VARCHAR) || '-' || CAST(month(sold_at) AS VARCHAR) || '-' || CAST(day(sold_at) AS VARCHAR),
         items), ',') AS line
FROM receipt_baskets
WHERE NOT coalesce(list_bool_or([regexp_matches(x, '[,\\r\\n]') FOR x IN items]), false)
  AND NOT (len(items) > 0 AND items[-1] = '')
"""

RECOMMEND_NEXT_ITEMS_SQL = RECEIPT_BASKETS_CTE + """
, train_b AS (SELECT * FROM receipt_baskets WHERE sold_at < TIMESTAMP '2024-12-01'),
train_sets AS (SELECT DISTINCT receipt_id, unnest(items) AS item FROM train_b),
train_hold AS (SELECT item, count(*) AS n FROM train_sets GROUP BY item),
train_rules AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*) AS pair_count
  FROM train_sets a JOIN train_sets b ON a.receipt_id = b.receipt_id AND a.item <> b.item GROUP BY 1, 2
),
kept AS (
  SELECT r.antecedent, r.consequent, r.pair_count / h.n * 100 AS confidence_pct
  FROM train_rules r JOIN train_hold h ON h.item = r.antecedent
  WHERE r.pair_count >= 20 AND r.pair_count * 100 >= 10 * h.n
),
score_sets AS (
  SELECT DISTINCT receipt_id, unnest(items) AS item FROM receipt_baskets WHERE sold_at >= TIMESTAMP '2024-12-01'
),
cands AS (
  SELECT s.receipt_id, k.consequent AS item, max(k.confidence_pct) / 100 AS score
  FROM score_sets s JOIN kept k ON k.antecedent = s.item
  WHERE NOT EXISTS (SELECT 1 FROM score_sets t WHERE t.receipt_id = s.receipt_id AND t.item = k.consequent)
  GROUP BY 1, 2
)
SELECT receipt_id, CAST(rnk AS INTEGER) AS rank, item, score FROM (
  SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY score DESC, encode(item)) AS rnk FROM cands
) WHERE rnk <= 3
"""

UNIFIED_MONTHLY_ITEM_COUNTS_SQL = LOG_BASKETS_CTE + """
, rl_ids AS (SELECT DISTINCT receipt_id, line_no, item FROM receipt_lines WHERE item IS NOT NULL),
rl_month AS (
  SELECT receipt_id, CAST(year(min(sold_at)) AS VARCHAR) || '-' || CAST(month(min(sold_at)) AS VARCHAR) AS month
  FROM receipt_lines GROUP BY receipt_id
),
rc AS (SELECT m.month, i.item, count(*) AS receipt_count FROM rl_ids i JOIN rl_month m USING (receipt_id) GROUP BY 1, 2)
SELECT coalesce(l.month, r.month) AS month, coalesce(l.item, r.item) AS item,
       coalesce(l.item_count, 0) AS log_count, coalesce(r.receipt_count, 0) AS receipt_count,
       coalesce(l.item_count, 0) + coalesce(r.receipt_count, 0) AS item_count
FROM monthly_t l FULL OUTER JOIN rc r ON l.month = r.month AND l.item = r.item
"""

BASKET_TABLE_UPSERT_JOB_SQL = RECEIPT_BASKET_LOAD_JOB_SQL

STORE_DAILY_SALES_JOB_SQL = RECEIPT_BASKETS_CTE + """
, sold AS (SELECT receipt_id, unnest(items) AS item FROM receipt_baskets),
per_receipt AS (
  SELECT receipt_id, count(*) AS units, count(*) FILTER (WHERE price IS NULL) AS unpriced_units,
         coalesce(sum(price), 0) AS revenue
  FROM sold LEFT JOIN price_list USING (item) GROUP BY receipt_id
)
SELECT store_code, CAST(sold_at AS DATE) AS sale_day, count(*) AS receipts,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units, CAST(coalesce(sum(unpriced_units), 0) AS BIGINT) AS unpriced_units,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue, coalesce(sum(revenue), 0) / count(*) AS average_receipt
FROM receipt_baskets LEFT JOIN per_receipt USING (receipt_id) GROUP BY 1, 2
"""

_REPORTED_AND_CURRENT = """
WITH known AS (
  SELECT 'current' AS side, * FROM receipt_lines
  UNION ALL
  SELECT 'reported', * FROM receipt_lines
  WHERE epoch_us(loaded_at) < epoch_us(CAST(date_trunc('month', sold_at) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP))
),
heads AS (
  SELECT side, receipt_id, min(store_code) AS store_code,
         CAST(year(min(sold_at)) AS VARCHAR) || '-' || CAST(month(min(sold_at)) AS VARCHAR) AS month
  FROM known GROUP BY 1, 2
),
sold AS (
  SELECT side, receipt_id, count(*) AS units, coalesce(sum(price), 0) AS revenue
  FROM (SELECT DISTINCT side, receipt_id, line_no, item FROM known WHERE item IS NOT NULL) LEFT JOIN price_list USING (item)
  GROUP BY 1, 2
)
"""

MONTH_CLOSE_RESTATEMENT_SQL = _REPORTED_AND_CURRENT + """
SELECT month, store_code,
       count(*) FILTER (WHERE side = 'reported') AS reported_receipts,
       CAST(coalesce(sum(units) FILTER (WHERE side = 'reported'), 0) AS BIGINT) AS reported_units,
       CAST(coalesce(sum(revenue) FILTER (WHERE side = 'reported'), 0) AS BIGINT) AS reported_revenue,
       count(*) FILTER (WHERE side = 'current') AS current_receipts,
       CAST(coalesce(sum(units) FILTER (WHERE side = 'current'), 0) AS BIGINT) AS current_units,
       CAST(coalesce(sum(revenue) FILTER (WHERE side = 'current'), 0) AS BIGINT) AS current_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE side = 'current'), 0) - coalesce(sum(revenue) FILTER (WHERE side = 'reported'), 0) AS BIGINT) AS revenue_change
FROM heads LEFT JOIN sold USING (side, receipt_id) GROUP BY 1, 2
"""

NEXT_PURCHASE_RULES_SQL = """
WITH bought AS (
  SELECT DISTINCT o_custkey AS c, o_orderdate AS d, p_name AS item
  FROM orders JOIN lineitem ON l_orderkey = o_orderkey JOIN part ON p_partkey = l_partkey
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND p_name IS NOT NULL
),
steps AS (
  SELECT * FROM (SELECT c, d, lead(d) OVER (PARTITION BY c ORDER BY d) AS e FROM (SELECT DISTINCT c, d FROM bought)) WHERE e IS NOT NULL
),
pairs AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*) AS n
  FROM steps s JOIN bought a ON a.c = s.c AND a.d = s.d JOIN bought b ON b.c = s.c AND b.d = s.e GROUP BY 1, 2
),
first AS (SELECT item, count(*) AS n FROM steps s JOIN bought a ON a.c = s.c AND a.d = s.d GROUP BY 1),
second AS (SELECT item, count(*) AS n FROM steps s JOIN bought b ON b.c = s.c AND b.d = s.e GROUP BY 1)
SELECT antecedent, consequent, p.n AS pair_count, f.n AS antecedent_count, s.n AS consequent_count,
       p.n / f.n * 100 AS confidence_pct, p.n * (SELECT count(*) FROM steps) / (f.n * s.n) AS lift
FROM pairs p JOIN first f ON f.item = antecedent JOIN second s ON s.item = consequent
"""

CLEAN_SETS_CTE = RECEIPT_BASKETS_CTE + f"""
, clean_items AS (
  SELECT receipt_id, store_code, CAST(sold_at AS DATE) AS day, {CLEAN_ITEM.format(x="item")} AS item
  FROM (SELECT receipt_id, store_code, sold_at, unnest(items) AS item FROM receipt_baskets)
),
sets AS (SELECT DISTINCT receipt_id, item FROM clean_items WHERE item <> ''),
holding AS (SELECT item, count(*) AS n FROM sets GROUP BY 1),
lifts AS (
  SELECT a.item, b.item AS other, count(*) AS n,
         count(*) * (SELECT count(*) FROM receipt_baskets) AS together, any_value(ha.n * hb.n) AS chance
  FROM sets a JOIN sets b ON a.receipt_id = b.receipt_id AND a.item <> b.item
  JOIN holding ha ON ha.item = a.item JOIN holding hb ON hb.item = b.item GROUP BY 1, 2
)
"""

# Every item's whole run of open days, one row each, in place of running totals.
SUSPECTED_STOCKOUTS_SQL = CLEAN_SETS_CTE + """
, sold AS (SELECT store_code, day, item, count(*) AS units FROM clean_items WHERE item <> '' AND store_code IS NOT NULL GROUP BY 1, 2, 3),
open_days AS (SELECT store_code, day, sum(units) AS units, row_number() OVER (PARTITION BY store_code ORDER BY day) AS place FROM sold GROUP BY 1, 2),
spans AS (SELECT store_code, item, min(day) AS first_sale, sum(units) AS item_units FROM sold GROUP BY 1, 2),
daily AS (
  SELECT s.store_code, s.item, item_units, d.day, d.units, place, x.units AS sold_units,
         sum(d.units) OVER (PARTITION BY s.store_code, s.item) AS span_units
  FROM spans s JOIN open_days d ON d.store_code = s.store_code AND d.day >= first_sale
  LEFT JOIN sold x ON x.store_code = s.store_code AND x.item = s.item AND x.day = d.day
),
gaps AS (SELECT *, place - row_number() OVER (PARTITION BY store_code, item ORDER BY day) AS island FROM daily WHERE sold_units IS NULL)
SELECT store_code, item, min(day) AS first_day, max(day) AS last_day, count(*) AS open_days,
       any_value(item_units) * sum(units) / any_value(span_units) AS expected_units
FROM gaps GROUP BY store_code, item, island HAVING any_value(item_units) * sum(units) >= 7 * any_value(span_units)
"""

SUBSTITUTE_ITEMS_SQL = CLEAN_SETS_CTE + """
, companions AS (SELECT item, other, ln(together / chance) AS w FROM lifts WHERE n >= 10 AND together > chance),
lengths AS (SELECT item, sqrt(sum(w * w)) AS length FROM companions GROUP BY 1),
alike AS (
  SELECT a.item, b.item AS substitute, round(sum(a.w * b.w) / (any_value(la.length) * any_value(lb.length)), 6) AS similarity
  FROM companions a JOIN companions b ON a.other = b.other AND a.item <> b.item
  JOIN lengths la ON la.item = a.item JOIN lengths lb ON lb.item = b.item GROUP BY 1, 2
)
SELECT item, CAST(place AS INTEGER) AS item_rank, substitute, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY similarity DESC, encode(substitute)) AS place FROM alike a
  WHERE similarity > 0 AND NOT EXISTS (SELECT 1 FROM lifts l WHERE l.item = a.item AND l.other = a.substitute AND together >= chance)
) WHERE place <= 5
"""

_DATE = "regexp_replace(date_text, '^[\\s\\x{FEFF}]+|[\\s\\x{FEFF}]+$', '', 'g')"

SALES_HISTORY_JOB_SQL = LOG_BASKETS_CTE + f"""
, rl AS (SELECT DISTINCT receipt_id, line_no, item FROM receipt_lines WHERE item IS NOT NULL),
heads AS (SELECT receipt_id, CAST(min(sold_at) AS DATE) AS day FROM receipt_lines GROUP BY 1),
archive_files AS (SELECT source_path, list((line_no, date_text, items) ORDER BY line_no) AS content FROM stored_baskets GROUP BY 1),
archive_copies AS (
  SELECT c.source_path FROM archive_files c JOIN archive_files o
  ON suffix(c.source_path, ' (1).log') AND o.source_path = left(c.source_path, length(c.source_path) - 8) || '.log' AND o.content = c.content
),
log_copies AS (SELECT source_path FROM ({DUPLICATE_LINE_REPORT_SQL}) WHERE kind = 'copied_file'),
dated AS (
  SELECT 'log' AS source, source_path || ':' || line_no AS basket_id, {_DATE} AS d, items FROM baskets
  WHERE source_path NOT IN (FROM log_copies)
  UNION ALL
  SELECT 'archive', source_path || ':' || line_no, {_DATE}, items FROM stored_baskets WHERE source_path NOT IN (FROM archive_copies)
),
every AS (
  SELECT source, basket_id, CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
         THEN try_cast(try_strptime(d, '%Y-%m-%d') AS DATE) END AS sale_date, items FROM dated
  UNION ALL
  SELECT 'receipt', CAST(receipt_id AS VARCHAR), day, coalesce((SELECT list(item ORDER BY line_no, encode(item)) FROM rl WHERE rl.receipt_id = heads.receipt_id), [])
  FROM heads
)
SELECT source, basket_id, sale_date, list_filter(list_transform(items, lambda x: {CLEAN_ITEM.format(x="x")}), lambda x: x <> '') AS items
FROM every WHERE sale_date IS NOT NULL
"""
