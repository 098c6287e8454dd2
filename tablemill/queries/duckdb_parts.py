"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Sequence

COMPLETE_DELIVERIES = """(
    SELECT * FROM deliveries
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(COLUMNS([
        'distance_km', 'weight_kg', 'temperature_c', 'litres_per_km', 'duration_min', 'price']))
)"""

COMPLETE_ANSWERS = """(
    SELECT * FROM survey_answers
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(monthly_spend) AND NOT isnan(satisfaction)
)"""

# One row per survey response and column, flagging whether the value is null or NaN.
ANSWER_MISSING_FLAGS = """(
    SELECT form, column_name,
           value IS NULL OR (value IN ('nan', '-nan')
                             AND column_name IN ('monthly_spend', 'satisfaction')) AS is_missing
    FROM (SELECT response_id AS form, COLUMNS(*)::VARCHAR FROM survey_answers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE form)))
)"""

# Aggregates over a double column named value. DuckDB's stddev raises an error on NaN and infinity.
NULL_STATS = """
    count(*) AS row_count, 100.0 * (count(*) - count(value)) / count(*) AS null_percentage"""
VALUE_STATS = """
    count(value) AS value_count, avg(value) AS mean,
    CASE WHEN count(value) < 2 THEN NULL
         WHEN bool_and(isfinite(value)) THEN stddev_samp(value) FILTER (isfinite(value))
         ELSE 'NaN'::DOUBLE END AS stddev,
    min(value) AS min_value, max(value) AS max_value"""


def unpivot_numeric(source: str, columns: Sequence[str]) -> str:
    """Build SQL to unpivot ``columns``, adding ``column_name`` and a double ``value``."""
    cast_exprs = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""(
        SELECT *, unnest({list(columns)}) AS column_name, unnest([{cast_exprs}]) AS value FROM {source}
    )"""


def unpivot_as_text(source: str) -> str:
    """Build SQL to unpivot all ``source`` columns into ``column_name`` and a string ``value``."""
    return f"""(
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {source})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    )"""


def held_out(key: str) -> str:
    """Build a SQL predicate that selects the test set of the hash-based 80/20 split on ``key``."""
    return f"(('0x' || left(md5('1:' || {key}), 8))::BIGINT % 100 >= 80)"


def item_tokens(columns: Sequence[str]) -> str:
    """Build a SQL expression for a row's list of ``<column>-<value>`` tokens."""
    return "[" + ", ".join(f"'{name}-' || {name}" for name in columns) + "]"


def itemset_counts(source: str, columns: Sequence[str], group_expr: str = "0") -> str:
    """Build SQL for ``grp``, ``items``, ``freq`` and ``rows_used`` per non-empty itemset found."""
    return f"""(
        SELECT * FROM (
            SELECT grp, count(*) AS freq, max(count(*)) OVER (PARTITION BY grp) AS rows_used,
                   list_sort(list_filter({item_tokens(columns)}, lambda t: t IS NOT NULL)) AS items
            FROM (SELECT *, {group_expr} AS grp FROM {source})
            GROUP BY grp, CUBE ({", ".join(columns)}))
        WHERE len(items) > 0
    )"""


def frequent_itemsets(baskets: str, support_denominator: int) -> str:
    """Build recursive SQL to mine frequent itemsets from the ``basket`` list column.

    Each step extends the itemsets by one token. Minimum support is ``1 / support_denominator``.
    """
    return f"""(
        WITH RECURSIVE
        baskets AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM {baskets}),
        total AS (SELECT count(*) AS rows_used FROM baskets),
        holders AS (SELECT DISTINCT id, unnest(basket) AS token FROM baskets),
        grown AS (
            SELECT []::VARCHAR[] AS items, list(id) AS ids FROM baskets
            UNION ALL
            SELECT list_append(items, token), list(id)
            FROM (SELECT items, unnest(ids) AS id FROM grown) JOIN holders USING (id)
            WHERE token IS NOT NULL AND (len(items) = 0 OR token > items[-1])
            GROUP BY items, token HAVING {support_denominator} * count(*) >= (FROM total))
        SELECT items, len(ids) AS freq, (FROM total) AS rows_used FROM grown WHERE len(items) > 0
    )"""


def runs_with_baseline(partition_by: str) -> str:
    """Build SQL to add each run's latest single-node ``baseline`` (ID, duration) in its group."""
    return f"""(
        SELECT *,
               last_value(if(nodes = 1, {{'id': run_id, 'sec': duration_sec}}, NULL) IGNORE NULLS)
               OVER (PARTITION BY {partition_by} ORDER BY finished_at, run_id) AS baseline
        FROM run_timings
    )"""


SPEEDUP_METRICS = """
    CASE WHEN nodes = 1 THEN 1
         WHEN baseline.sec != 0 AND duration_sec > 0 AND nodes > 0 THEN baseline.sec / duration_sec
         ELSE 0 END AS speedup,
    if(nodes > 0, speedup / nodes, 0) AS efficiency"""
