"""Raking weights that make the sample representative of the full population."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, struct, when

from rollbook.functions.codes import classify
from rollbook.plans.students import build_population
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.sources.schemas import PERSON
from rollbook.sources.tables import Source, Tables
from rollbook.storage import materialize

# A contingency table cell: one category per raking dimension.
Cell = tuple[str, ...]


def cohort_raking_weights(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    iterations: int = 50,
) -> DataFrame:
    """Weight students to match the population totals by sex, ethnicity and citizenship.

    Students in the same cell always get the same weight, so Spark counts the cells (at most 27)
    once and the iterations run on those counts instead of on student rows.
    """
    dimension_specs = {
        "sex_group": ("sex", [rules.male, rules.female]),
        "ethnicity_group": (
            "ethnicity_code",
            [str(rules.not_hispanic), str(rules.hispanic)],
        ),
        "citizen_group": ("citizen_code", [rules.citizen, rules.noncitizen]),
    }
    dimensions = {
        dimension: when(col(column).isin(codes), col(column)).otherwise("other")
        for dimension, (column, codes) in dimension_specs.items()
    }
    population = materialize(
        build_population(Tables(spark, source), dimensions), "population"
    )
    cell_counts = (
        population.groupBy(struct(*dimensions))
        .agg(count("*"), count_if("is_student"))
        .collect()
    )
    weights = rake(
        sample={
            tuple(cell): student_count
            for cell, _, student_count in cell_counts
            if student_count
        },
        universe={
            tuple(cell): population_count for cell, population_count, _ in cell_counts
        },
        iterations=iterations,
    )
    cell_key = array(*dimensions)
    weight = classify(
        (cell_key == lit(list(cell)), value) for cell, value in weights.items()
    )
    students = population.filter("is_student").select(PERSON, *dimensions)
    return students.withColumn("weight", weight.cast("double"))


def rake(
    sample: dict[Cell, int], universe: dict[Cell, int], iterations: int
) -> dict[Cell, float]:
    """Compute the per-member weight of each sampled cell by iterative proportional fitting."""
    weights = dict.fromkeys(sorted(sample), 1.0)
    axes = range(max(map(len, sample), default=0))
    for axis in list(axes) * iterations:
        target_totals = _marginal_totals(universe, axis)
        weighted_totals = _marginal_totals(
            {cell: sample[cell] * weight for cell, weight in weights.items()}, axis
        )
        for cell in weights:
            weights[cell] *= target_totals[cell[axis]] / weighted_totals[cell[axis]]
    return weights


def _marginal_totals(cell_totals: dict[Cell, float], axis: int) -> Counter:
    marginals = Counter()
    for cell, total in cell_totals.items():
        marginals[cell[axis]] += total
    return marginals
