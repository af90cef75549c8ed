"""Integrity checks for the star schema, whose tables do not enforce database constraints."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import labels
from cartwheel.operators.keys import orphans, find_primary_key_violations
from cartwheel.plans import batch, messages
from cartwheel.schemas import (
    FACTS,
    MAX_TYPE_LENGTH,
    PRIMARY_KEYS,
    PRODUCTS,
    UNKNOWN_INTERACTION,
    USERS,
)

_DIMENSIONS = (PRODUCTS, USERS)


def _dimension_key(table: str) -> tuple:
    return F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias(
        "key_value"
    )


def find_key_collisions(
    events: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find keys that would be duplicated if each ``file_name`` appended its products and users."""
    keys = F.array(*(F.struct(*_dimension_key(table)) for table in dimensions))
    occurrences = events.select(F.inline(keys), "file_name").distinct()
    for table, dimension_df in dimensions.items():
        occurrences = occurrences.unionByName(
            dimension_df.select(*_dimension_key(table)), True
        )
    key_counts = occurrences.groupBy("table_name", "key_value").agg(
        F.count_if(F.col("file_name").isNull()).alias("stored_rows"),
        F.count("file_name").alias("files"),
        F.min("file_name").alias("first_file"),
    )
    return key_counts.filter(F.col("stored_rows") + F.col("files") > 1)


def find_foreign_key_violations(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per fact and foreign key with no match in the product or user dimension."""
    violations = []
    for table, dimension_df in dimensions.items():
        key = PRIMARY_KEYS[table]
        orphan_rows = orphans(facts.select("evento_id", key), dimension_df, key)
        key_columns = F.lit(key).alias("column_name"), F.col(key).alias("missing_key")
        violations.append(orphan_rows.select("evento_id", *key_columns))
    return reduce(DataFrame.union, violations)


def audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Audit the star schema and return the number of violating rows per table and rule."""

    def count_violations(
        table: str, rule: str, violations: DataFrame, count_col: str | None = None
    ) -> DataFrame:
        violation_count = (
            F.coalesce(F.sum(count_col), F.lit(0)) if count_col else F.count("*")
        )
        label_columns = F.lit(table).alias("table_name"), F.lit(rule).alias("rule")
        return violations.agg(violation_count.alias("violations")).select(
            *label_columns, "violations"
        )

    facts = tables[FACTS]
    results = [
        count_violations(
            table,
            "primary_key",
            find_primary_key_violations(df, PRIMARY_KEYS[table]),
            "row_count",
        )
        for table, df in tables.items()
    ]
    for dimension in _DIMENSIONS:
        key = PRIMARY_KEYS[dimension]
        orphan_rows = orphans(facts.select("evento_id", key), tables[dimension], key)
        results.append(count_violations(FACTS, f"foreign_key_{key}", orphan_rows))
    return reduce(DataFrame.union, results).union(_count_row_rule_violations(facts))


def _count_row_rule_violations(facts: DataFrame) -> DataFrame:
    event_type = F.col("event_type")
    origin = F.col("origen_flujo")
    batch_label = labels.interaction_label(event_type, UNKNOWN_INTERACTION)
    expected_label = F.when(origin == batch.ORIGIN, batch_label).otherwise(
        labels.interaction_label(event_type)
    )
    max_length = F.greatest(F.length(event_type), F.length("tipo_interaccion"))
    violation_conditions = {
        "text_length": max_length > MAX_TYPE_LENGTH,
        "known_origin": origin.isNull() | ~origin.isin(batch.ORIGIN, messages.ORIGIN),
        "interaction_label": ~expected_label.eqNullSafe(F.col("tipo_interaccion")),
        "purchase_flag": ~labels.purchase_flag(event_type).eqNullSafe(
            F.col("es_compra")
        ),
    }
    counts = facts.agg(
        *(
            F.count_if(condition).alias(rule)
            for rule, condition in violation_conditions.items()
        )
    )
    counts_by_rule = counts.unpivot(
        [], list(violation_conditions), "rule", "violations"
    )
    return counts_by_rule.select(F.lit(FACTS).alias("table_name"), "rule", "violations")
