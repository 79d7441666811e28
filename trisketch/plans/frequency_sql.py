"""Reference SQL (DuckDB) for the frequency and streaming jobs.

The sketch hashes are spelled out with the same coefficients and exact
non-negative remainders, so the cells, estimates and moments must match the
Spark jobs exactly.  Streaming jobs are checked against the same statistics
computed in batch over the rows they must cover.
"""

from __future__ import annotations

from trisketch.functions.hashing import MERSENNE_31, STANDARD_BUCKET_COEFFS, STANDARD_SIGN_COEFFS
from trisketch.plans.frequency import LEFT, RIGHT, SKETCH_WIDTH, TOP_K
from trisketch.plans.graph_sql import int_field_sql

P = MERSENNE_31


def _reduced(x: str) -> str:
    return f"((CAST({x} AS BIGINT) % {P} + {P}) % {P})"


def _horner(coeffs: tuple[int, ...], x: str) -> str:
    acc = f"CAST({coeffs[0]} AS BIGINT)"
    for c in coeffs[1:]:
        acc = f"(({acc}) * {x} + {c}) % {P}"
    return acc


def bucket_sql(j: int, x: str, width: int) -> str:
    return f"(({_horner(STANDARD_BUCKET_COEFFS[j], _reduced(x))}) % {width})"


def sign_sql(j: int, x: str) -> str:
    return f"(CASE WHEN ({_horner(STANDARD_SIGN_COEFFS[j], _reduced(x))}) % 2 = 1 THEN 1 ELSE -1 END)"


DEPTH = len(STANDARD_BUCKET_COEFFS)


def hist_sql(source: str, left: int, right: int) -> str:
    return f"SELECT item, count(*) AS freq FROM ({source}) WHERE item BETWEEN {left} AND {right} GROUP BY item"


def cells_sql(hist: str, width: int, by: str = "") -> str:
    """Sketch cells ``(by..., j, bucket, counter)`` of a histogram ``(by..., item, freq)``."""
    pre = f"{by}, " if by else ""
    rows = " UNION ALL ".join(
        f"SELECT {pre}{j} AS j, {bucket_sql(j, 'item', width)} AS bucket, freq * {sign_sql(j, 'item')} AS v FROM ({hist})"
        for j in range(DEPTH)
    )
    return (f"SELECT {pre}CAST(j AS INTEGER) AS j, CAST(bucket AS INTEGER) AS bucket, CAST(sum(v) AS BIGINT) AS counter "
            f"FROM ({rows}) GROUP BY ALL")


def estimates_sql(probes: str, cells: str, width: int, cols: str = "p.item") -> str:
    """``cols`` of ``probes`` (alias p, with ``item``) and ``est_freq`` from the sketch ``cells``."""
    joins = " ".join(
        f"LEFT JOIN ({cells}) c{j} ON c{j}.j = {j} AND c{j}.bucket = {bucket_sql(j, 'p.item', width)}"
        for j in range(DEPTH)
    )
    values = ", ".join(f"{sign_sql(j, 'p.item')} * coalesce(c{j}.counter, 0)" for j in range(DEPTH))
    return f"SELECT {cols}, CAST(list_sort([{values}])[{DEPTH // 2 + 1}] AS BIGINT) AS est_freq FROM ({probes}) p {joins}"


def f2_est_sql(cells: str) -> str:
    sums = ", ".join(
        f"coalesce((SELECT sum(CAST(counter AS HUGEINT) * counter) FROM ({cells}) WHERE j = {j}), 0)" for j in range(DEPTH)
    )
    return f"CAST(list_sort([{sums}])[{DEPTH // 2 + 1}] AS DECIMAL(38,0))"


def _norm(x: str, n: str) -> str:
    return f"CAST({x} AS DOUBLE) / nullif(CAST({n} AS DOUBLE) * CAST({n} AS DOUBLE), 0)"


def report_sql(source: str, left: int, right: int, k: int, width: int, total: str | None = None) -> str:
    """The frequency report over ``source`` (rows with ``item``; NULL items count only in ``total``)."""
    hist = hist_sql(source, left, right)
    cells = cells_sql("SELECT * FROM hist", width)
    total = total or f"(SELECT count(*) FROM ({source}))"
    return f"""
WITH hist AS ({hist}),
cells AS ({cells}),
top AS (SELECT CAST(row_number() OVER (ORDER BY freq DESC, item) AS INTEGER) AS rank, item, freq
        FROM hist ORDER BY freq DESC, item LIMIT {k}),
top_est AS ({estimates_sql("SELECT * FROM top", "SELECT * FROM cells", width, "p.rank, p.item, p.freq")}),
n AS (SELECT coalesce(sum(freq), 0) AS n_in_range, count(*) AS n_distinct,
             coalesce(sum(CAST(freq AS HUGEINT) * freq), 0) AS f2 FROM hist),
summary AS (
    SELECT CAST({total} AS BIGINT) AS n_total, CAST(n_in_range AS BIGINT) AS n_in_range,
           CAST(n_distinct AS BIGINT) AS n_distinct, CAST({right - left + 1} AS BIGINT) AS range_width,
           {_norm('f2', 'n_in_range')} AS f2_norm,
           {_norm(f2_est_sql('SELECT * FROM cells'), 'n_in_range')} AS f2_est_norm,
           CAST((SELECT count(*) FROM top) AS INTEGER) AS n_top,
           (SELECT avg(abs(freq - est_freq) / freq) FROM top_est) AS avg_rel_error
    FROM n)
SELECT t.rank, t.item, t.freq, t.est_freq, s.n_total, s.n_in_range, s.n_distinct, s.range_width,
       s.f2_norm, s.f2_est_norm, s.n_top, s.avg_rel_error
FROM summary s LEFT JOIN top_est t ON true"""


EVENTS = "SELECT * FROM item_events WHERE item IS NOT NULL"
HIST = hist_sql(EVENTS, LEFT, RIGHT)
CELLS = cells_sql(HIST, SKETCH_WIDTH)

FILTER_RANGE = f"SELECT event_id, item FROM ({EVENTS}) WHERE item BETWEEN {LEFT} AND {RIGHT}"

ITEM_COUNTS = f"""
SELECT CAST(count(*) AS BIGINT) AS n_total,
       CAST(count(*) FILTER (WHERE item BETWEEN {LEFT} AND {RIGHT}) AS BIGINT) AS n_in_range FROM ({EVENTS})"""

EXACT_FREQUENCIES = f"SELECT item, CAST(freq AS BIGINT) AS freq FROM ({HIST})"

DISTINCT_ITEMS = f"SELECT CAST(count(*) AS BIGINT) AS n_distinct, CAST({RIGHT - LEFT + 1} AS BIGINT) AS range_width FROM ({HIST})"

EXACT_F2 = f"""
SELECT CAST(coalesce(sum(CAST(freq AS HUGEINT) * freq), 0) AS DECIMAL(38,0)) AS f2,
       {_norm('sum(CAST(freq AS HUGEINT) * freq)', 'sum(freq)')} AS f2_norm FROM ({HIST})"""

TOP_K_ITEMS = f"""
SELECT CAST(row_number() OVER (ORDER BY freq DESC, item) AS INTEGER) AS rank, item, CAST(freq AS BIGINT) AS freq
FROM ({HIST}) ORDER BY freq DESC, item LIMIT {TOP_K}"""

COUNT_SKETCH = CELLS
MERGE_SKETCHES = CELLS

FEED_SKETCHES = cells_sql(
    f"SELECT feed, item, count(*) AS freq FROM ({EVENTS}) WHERE item BETWEEN {LEFT} AND {RIGHT} GROUP BY feed, item",
    SKETCH_WIDTH, by="feed")

FEED_SIMILARITY = f"""
WITH freqs AS (SELECT feed, item, count(*) AS freq FROM item_events WHERE item BETWEEN {LEFT} AND {RIGHT} GROUP BY ALL),
cells AS ({FEED_SKETCHES}),
moments AS (SELECT feed, sum(CAST(freq AS DOUBLE) * freq) AS f2 FROM freqs GROUP BY feed),
exact AS (
    SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS n, sum(a.freq * b.freq) AS product
    FROM freqs a JOIN freqs b ON a.item = b.item AND a.feed < b.feed GROUP BY ALL),
per_row AS (
    SELECT a.feed AS feed_a, b.feed AS feed_b, a.j, sum(a.counter * b.counter) AS product
    FROM cells a JOIN cells b ON a.j = b.j AND a.bucket = b.bucket AND a.feed < b.feed GROUP BY ALL),
estimates AS (
    SELECT feed_a, feed_b, list_sort(list(coalesce(product, 0)))[2] AS est_product
    FROM (SELECT DISTINCT a.feed AS feed_a, b.feed AS feed_b, range AS j FROM moments a, moments b, range(3))
    LEFT JOIN per_row USING (feed_a, feed_b, j) GROUP BY ALL)
SELECT a.feed AS feed_a, b.feed AS feed_b, CAST(coalesce(n, 0) AS BIGINT) AS shared_items,
       CAST(coalesce(product, 0) AS DECIMAL(38, 0)) AS product, CAST(est_product AS DECIMAL(38, 0)) AS est_product,
       least(1.0, coalesce(product, 0) / sqrt(a.f2 * b.f2)) AS similarity
FROM moments a JOIN moments b ON a.feed < b.feed
JOIN estimates e ON e.feed_a = a.feed AND e.feed_b = b.feed LEFT JOIN exact x ON x.feed_a = a.feed AND x.feed_b = b.feed"""

BATCH_SKETCH_DELTAS = cells_sql(
    f"SELECT date_trunc('second', received_at) AS batch_start, item, count(*) AS freq FROM ({EVENTS}) "
    f"WHERE item BETWEEN {LEFT} AND {RIGHT} GROUP BY ALL", SKETCH_WIDTH, by="batch_start")

ESTIMATE_FREQUENCIES = estimates_sql(f"SELECT range AS item FROM range({LEFT}, {RIGHT + 1})", CELLS, SKETCH_WIDTH)

_N_IN_RANGE = f"(SELECT count(*) FROM ({EVENTS}) WHERE item BETWEEN {LEFT} AND {RIGHT})"

ESTIMATE_F2 = f"""
SELECT {f2_est_sql(CELLS)} AS f2_est, {_norm(f2_est_sql(CELLS), _N_IN_RANGE)} AS f2_est_norm"""

F2_ESTIMATE_ERROR = f"""
WITH x AS ({EXACT_F2}), e AS ({ESTIMATE_F2})
SELECT f2, f2_est, f2_norm, f2_est_norm,
       CAST(abs(f2_est - f2) AS DOUBLE) / nullif(CAST(f2 AS DOUBLE), 0) AS rel_error FROM x, e"""

_TOP_EST = estimates_sql(TOP_K_ITEMS, CELLS, SKETCH_WIDTH, "p.rank, p.item, p.freq")

TOP_K_ERROR = f"""
SELECT CAST(count(*) AS INTEGER) AS n_top, avg(abs(freq - est_freq) / freq) AS avg_rel_error FROM ({_TOP_EST})"""

TOP_K_ESTIMATED = f"""
WITH est AS ({ESTIMATE_FREQUENCIES}), h AS ({HIST})
SELECT CAST(row_number() OVER (ORDER BY est_freq DESC, est.item) AS INTEGER) AS rank, est.item, est_freq,
       CAST(coalesce(h.freq, 0) AS BIGINT) AS freq
FROM est LEFT JOIN h ON h.item = est.item ORDER BY est_freq DESC, est.item LIMIT {TOP_K}"""

FREQUENCY_ESTIMATE_ERRORS = f"""
SELECT item, CAST(freq AS BIGINT) AS freq, est_freq, CAST(abs(freq - est_freq) AS BIGINT) AS abs_error,
       abs(freq - est_freq) / freq AS rel_error
FROM ({estimates_sql(HIST, CELLS, SKETCH_WIDTH, "p.item, p.freq")})"""

FREQUENCY_REPORT = report_sql(EVENTS, LEFT, RIGHT, TOP_K, SKETCH_WIDTH)

_PARSED_LINES = f"""
    SELECT line_id, received_at, feed, line, date_trunc('second', received_at) AS batch_start,
           {int_field_sql('line')} AS item FROM item_lines"""

PROBE_ESTIMATES = f"""
WITH probes AS (SELECT DISTINCT item FROM ({_PARSED_LINES}) WHERE item BETWEEN {LEFT} AND {RIGHT}),
h AS ({HIST}),
est AS ({estimates_sql("SELECT * FROM probes", CELLS, SKETCH_WIDTH)})
SELECT est.item, est_freq, CAST(coalesce(h.freq, 0) AS BIGINT) AS freq FROM est LEFT JOIN h ON h.item = est.item"""

_EVENT_VALUES = """
    SELECT CAST(floor(value) AS BIGINT) AS item FROM events
    WHERE value IS NOT NULL AND NOT isnan(value) AND value >= -9223372036854775808.0 AND value < 9223372036854775808.0"""

EVENT_VALUE_FREQUENCY_REPORT = report_sql(_EVENT_VALUES, 5, 200, TOP_K, 32)

QUARANTINE_ITEM_LINES = f"""
SELECT line_id, feed, batch_start, item IS NOT NULL AS good, item FROM ({_PARSED_LINES})"""

ITEM_LINE_QUALITY = f"""
SELECT feed, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(item) AS BIGINT) AS n_good,
       CAST(count(*) - count(item) AS BIGINT) AS n_bad, CAST(count(*) FILTER (WHERE item < 0) AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE item BETWEEN {LEFT} AND {RIGHT}) AS BIGINT) AS n_in_range,
       CAST(count(DISTINCT item) FILTER (WHERE item BETWEEN {LEFT} AND {RIGHT}) AS BIGINT) AS n_distinct
FROM ({_PARSED_LINES}) GROUP BY feed"""

RAW_LINE_FREQUENCY_REPORT = report_sql(_PARSED_LINES, LEFT, RIGHT, TOP_K, SKETCH_WIDTH)


def _admitted(source: str) -> str:
    """Rows of ``source`` in the one-second batches admitted by the 35% threshold rule."""
    return f"""
    SELECT s.* FROM ({source}) s JOIN (
        SELECT b FROM (
            SELECT b, coalesce(sum(n) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
            FROM (SELECT date_trunc('second', received_at) AS b, count(*) AS n FROM ({source}) GROUP BY 1))
        WHERE before < ceil(0.35 * (SELECT count(*) FROM ({source})))
    ) a ON a.b = date_trunc('second', s.received_at)"""


THRESHOLD_BATCH_LEDGER = f"""
WITH per AS (
    SELECT date_trunc('second', received_at) AS batch_start, count(*) AS n_rows,
           count(*) FILTER (WHERE item BETWEEN {LEFT} AND {RIGHT}) AS n_in_range FROM ({EVENTS}) GROUP BY 1),
led AS (SELECT *, coalesce(sum(n_rows) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS rows_before FROM per)
SELECT batch_start, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_in_range AS BIGINT) AS n_in_range,
       CAST(rows_before AS BIGINT) AS rows_before,
       rows_before < ceil(0.35 * (SELECT count(*) FROM ({EVENTS}))) AS admitted FROM led"""

INGEST_UNTIL_THRESHOLD = f"""
SELECT CAST(count(DISTINCT date_trunc('second', received_at)) AS BIGINT) AS batches,
       max(date_trunc('second', received_at)) AS last_batch_start, CAST(count(*) AS BIGINT) AS n_total,
       CAST(count(*) FILTER (WHERE item BETWEEN {LEFT} AND {RIGHT}) AS BIGINT) AS n_in_range
FROM ({_admitted(EVENTS)})"""

STREAM_FREQUENCY_REPORT_JOB = report_sql(_admitted(EVENTS), LEFT, RIGHT, TOP_K, SKETCH_WIDTH)
SKETCH_INGEST_RESTART = STREAM_FREQUENCY_REPORT_JOB
COUNT_SKETCH_STREAM_JOB = report_sql(_admitted(_PARSED_LINES), LEFT, RIGHT, TOP_K, SKETCH_WIDTH)

STREAMING_F2 = f"""
WITH x AS ({EXACT_F2}), e AS ({ESTIMATE_F2}) SELECT f2, f2_norm, f2_est, f2_est_norm FROM x, e"""

FREQUENCY_SQL = {
    "filter_range": FILTER_RANGE,
    "item_counts": ITEM_COUNTS,
    "exact_frequencies": EXACT_FREQUENCIES,
    "distinct_items": DISTINCT_ITEMS,
    "exact_f2": EXACT_F2,
    "top_k_items": TOP_K_ITEMS,
    "count_sketch": COUNT_SKETCH,
    "merge_sketches": MERGE_SKETCHES,
    "feed_sketches": FEED_SKETCHES,
    "feed_similarity": FEED_SIMILARITY,
    "batch_sketch_deltas": BATCH_SKETCH_DELTAS,
    "estimate_frequencies": ESTIMATE_FREQUENCIES,
    "estimate_f2": ESTIMATE_F2,
    "f2_estimate_error": F2_ESTIMATE_ERROR,
    "top_k_error": TOP_K_ERROR,
    "top_k_estimated": TOP_K_ESTIMATED,
    "frequency_estimate_errors": FREQUENCY_ESTIMATE_ERRORS,
    "frequency_report": FREQUENCY_REPORT,
    "probe_estimates": PROBE_ESTIMATES,
    "event_value_frequency_report": EVENT_VALUE_FREQUENCY_REPORT,
    "quarantine_item_lines": QUARANTINE_ITEM_LINES,
    "item_line_quality": ITEM_LINE_QUALITY,
    "raw_line_frequency_report": RAW_LINE_FREQUENCY_REPORT,
    "streaming_count_sketch": COUNT_SKETCH,
    "streaming_exact_frequencies": EXACT_FREQUENCIES,
    "streaming_item_counts": ITEM_COUNTS,
    "streaming_distinct_items": DISTINCT_ITEMS,
    "streaming_top_k_items": TOP_K_ITEMS,
    "streaming_f2": STREAMING_F2,
    "streaming_item_line_quarantine": QUARANTINE_ITEM_LINES,
    "threshold_batch_ledger": THRESHOLD_BATCH_LEDGER,
    "ingest_until_threshold": INGEST_UNTIL_THRESHOLD,
    "stream_frequency_report_job": STREAM_FREQUENCY_REPORT_JOB,
    "sketch_ingest_restart": SKETCH_INGEST_RESTART,
    "count_sketch_stream_job": COUNT_SKETCH_STREAM_JOB,
}
