"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
)

from rollbook.functions.text import normalize_text
from rollbook.operators.joins import union_all
from rollbook.plans.ledger import read_distinct_transactions
from rollbook.sources.schemas import PERSON, get_tables_with_column
from rollbook.sources.tables import Source, Tables

# Log2 of the HyperLogLog register count. The standard error is 0.8% for the many sketches per
# code and term, and 0.4% for the few per-table sketches.
LOG_REGISTERS_PER_CODE = 14
LOG_REGISTERS_PER_TABLE = 16
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Top-k sketch capacity. Keeps the count error within about 0.02% of the field's row count.
TRACKED_VALUES = 10_000
# Minimum estimated share of the field and minimum row count for a value to be reported.
FREQUENT_SHARE, FREQUENT_ROWS = 0.0015, 3
# Maximum number of upstream tasks whose sketches are merged by a single task.
MERGE_FAN_IN = 1000

PLACEHOLDER_FIELDS = {
    "ssn": "person_bio",
    "line1": "addresses",
    "phone_number": "phones",
    "email": "emails",
}


def approx_persons_by_detail_code(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct persons charged per ledger code, by term and overall (null term)."""
    charges = Tables(spark, source).read("account_txns", _is_coded_charge())
    sketch = hll_sketch_agg(PERSON, LOG_REGISTERS_PER_CODE).alias("sketch")
    term_sketches = charges.groupBy("detail_code", "term_code", _merge_group()).agg(
        sketch
    )
    rollup_terms = explode(array_distinct(array("term_code", lit(None))))
    return (
        term_sketches.withColumn("term_code", rollup_terms)
        .groupBy("detail_code", "term_code")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("persons"))
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 charge amounts for each ledger code."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "amount", list(probabilities.values()), QUANTILE_ACCURACY
    )
    charges = read_distinct_transactions(
        Tables(spark, source), "detail_code", "amount", where=_is_coded_charge()
    )
    return charges.groupBy("detail_code").agg(
        count("*").alias("postings"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )


def approx_placeholder_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find frequent identifiers and contact values that are likely placeholders or shared.

    Nearly all values occur once or twice. The top-k sketch evicts them instead of shuffling them.
    """
    tables = Tables(spark, source)

    def build_top_k_sketches(field: str, table: str) -> DataFrame:
        values = (
            tables.read(table)
            .select(normalize_text(field).alias("value"))
            .filter("value != ''")
        )
        return values.groupBy(_merge_group()).agg(
            lit(field).alias("field"),
            expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES}) AS sketch"),
            count("*").alias("field_rows"),
        )

    partial_sketches = union_all(
        build_top_k_sketches(field, table)
        for field, table in PLACEHOLDER_FIELDS.items()
    )
    field_sketches = partial_sketches.groupBy("field").agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES}) AS sketch"),
        F.sum("field_rows").alias("field_rows"),
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {TRACKED_VALUES})"
    counts = field_sketches.selectExpr(
        "field", f"inline({top_k_expr}) AS (field_value, value_count)", "field_rows"
    )
    return counts.filter(
        f"value_count >= greatest({FREQUENT_SHARE} * field_rows, {FREQUENT_ROWS})"
    )


def approx_source_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the person overlap of each pair of source tables, scanning each table once."""
    tables = Tables(spark, source)
    table_names = sorted(get_tables_with_column(PERSON))
    persons = union_all(
        tables.raw(n).selectExpr(f"'{n}' AS name", PERSON) for n in table_names
    )
    sketches = (
        persons.groupBy("name", _merge_group())
        .agg(hll_sketch_agg(PERSON, LOG_REGISTERS_PER_TABLE).alias("sketch"))
        .selectExpr(
            *(
                f"hll_union_agg(sketch) FILTER (WHERE name = '{n}') AS {n}"
                for n in table_names
            )
        )
    )
    pairs = [
        f"struct('{a}' AS table_a, '{b}' AS table_b, {a} AS sketch_a, {b} AS sketch_b)"
        for a, b in combinations(table_names, 2)
    ]
    count_a = hll_sketch_estimate("sketch_a")
    count_b = hll_sketch_estimate("sketch_b")
    union_count = hll_sketch_estimate(hll_union("sketch_a", "sketch_b", True))
    intersection_count = greatest(
        least(count_a + count_b - union_count, count_a, count_b), lit(0)
    )
    return sketches.selectExpr(f"inline(array({', '.join(pairs)}))").select(
        "table_a",
        "table_b",
        count_a.alias("persons_a"),
        count_b.alias("persons_b"),
        intersection_count.alias("persons_both"),
    )


def _is_coded_charge() -> Column:
    return (col("amount") > 0) & (col("detail_code") != "")


def _merge_group() -> Column:
    """Return a grouping key that buckets partitions so sketches are merged in two stages."""
    return expr(f"spark_partition_id() div {MERGE_FAN_IN}").alias("merge_group")
