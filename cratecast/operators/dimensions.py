"""Customer and product dimension tables, and aggregations that avoid joining them to every fact row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, when

from cratecast.operators.distributions import VALUE_KEY, unpivot_values
from cratecast.operators.joins import lookup_join
from cratecast.session import run_in_parallel
from cratecast.sources.scratch import materialize


@dataclass(frozen=True)
class Dimensions:
    """Dimension tables with one row per key. Each table's first column is its join key."""

    tables: tuple[DataFrame, ...] = ()

    @classmethod
    def of(cls, *tables: DataFrame) -> Dimensions:
        """Create an instance from tables whose non-key columns have distinct names."""
        return cls(tables)

    def __add__(self, other: Dimensions) -> Dimensions:
        return Dimensions(self.tables + other.tables)

    @property
    def columns(self) -> list[str]:
        """The non-key columns of all tables."""
        return [name for table in self.tables for name in table.columns[1:]]

    def merged(self) -> Dimensions:
        """Merge and materialize the tables that share a join key, so facts need only one join per key."""

        def merge_on_key(key: str) -> DataFrame:
            tables = [table for table in self.tables if table.columns[0] == key]
            return materialize(
                reduce(lambda left, right: left.join(right, key, "full"), tables)
            )

        keys = dict.fromkeys(table.columns[0] for table in self.tables)
        return Dimensions.of(
            *run_in_parallel(
                self.tables[0].sparkSession,
                *(partial(merge_on_key, key) for key in keys),
            )
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join every table whose join key is a column of `df`; unmatched keys get nulls."""
        for table in self.tables:
            if table.columns[0] in df.columns:
                df = lookup_join(df, table, table.columns[:1])
        return df

    def value_counts(
        self,
        facts: DataFrame,
        columns: Sequence[str],
        weights: Mapping[str, Column] | None = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Compute and materialize value counts as if the facts were joined to these dimensions.

        The facts are pre-aggregated in one pass, by each join key and each requested fact column, and only those
        aggregates are joined. `weights` must be additive aggregates, and defaults to the row count as `n`.
        """
        weights = weights or {"n": count("*")}
        fact_columns = [name for name in columns if name not in self.columns]
        required_tables = [
            table for table in self.tables if set(table.columns[1:]) & set(columns)
        ]
        grouping_columns = list(
            dict.fromkeys(
                [*fact_columns, *(table.columns[0] for table in required_tables)]
            )
        )
        fact_counts = materialize(
            facts.groupingSets(
                [[*by, name] for name in grouping_columns], *by, *grouping_columns
            ).agg(
                coalesce(
                    *(when(grouping(name) == 0, name) for name in grouping_columns)
                ).alias("_tally"),
                *(weight.alias(name) for name, weight in weights.items()),
            )
        )
        id_columns = [*by, *weights]

        def select_grouping_set(name: str) -> DataFrame:
            return fact_counts.filter(col("_tally") == name).select(name, *id_columns)

        partial_counts = []
        if fact_columns:
            unpivoted = unpivot_values(
                fact_counts, fact_columns, ["_tally", *id_columns]
            )
            partial_counts.append(
                unpivoted.filter(col("feature") == col("_tally")).drop("_tally")
            )
        for table in required_tables:
            key, *attributes = table.columns
            joined = select_grouping_set(key).join(table, key, "left")
            partial_counts.append(
                unpivot_values(
                    joined, [name for name in attributes if name in columns], id_columns
                )
            )
        unpivoted = reduce(DataFrame.unionByName, partial_counts)
        return materialize(
            unpivoted.groupBy(*by, *VALUE_KEY).agg(
                *(F.sum(name).alias(name) for name in weights)
            )
        )


NO_DIMENSIONS = Dimensions()
