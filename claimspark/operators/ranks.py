"""Ranking with SQL ``RANK`` semantics that scales to tables and groups of any size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimspark.operators.joins import join_dimension
from claimspark.operators.running import running_sum, with_window_columns
from claimspark.sources.scratch import materialize


@dataclass(frozen=True)
class RankSpec:
    """A ranking by a numeric column, either global or partitioned by the ``within`` column."""

    by: str
    descending: bool = False
    within: str | None = None

    @property
    def group(self) -> str:
        return f"CAST({self.within or 'NULL'} AS STRING)"

    @property
    def sort_value(self) -> str:
        """SQL for the sort key. Subtracts from zero, as negating 0 gives -0.0, a distinct key."""
        return f"0D {'-' if self.descending else '+'} {self.by}"


def with_ranks(df: DataFrame, row_key: str, **rank_specs: RankSpec) -> DataFrame:
    """Add a rank column per spec: 1 plus the number of rows that sort strictly earlier.

    Null values get a null rank. Rows are first counted per value, so any number of ties collapses
    to one row. All rankings share a single running sum over those counts.
    """
    input_df = materialize(df)
    stack_args = ", ".join(
        f"'{name}', {s.group}, {s.sort_value}" for name, s in rank_specs.items()
    )
    counts_df = (
        input_df.selectExpr(
            f"stack({len(rank_specs)}, {stack_args}) AS (_ranking, _group, _value)"
        )
        .filter("_value IS NOT NULL")
        .groupBy("_ranking", "_group", "_value")
        .count()
    )
    cumulative_df = materialize(
        with_window_columns(
            counts_df, ["_ranking", "_group"], ["_value"], through=running_sum("count")
        )
    )
    ranked_df = input_df
    for name, spec in rank_specs.items():
        rank_lookup_df = cumulative_df.filter(f"_ranking = '{name}'").selectExpr(
            "_group", "_value", f"through - count + 1 AS {name}"
        )
        join_key_exprs = [f"{spec.group} AS _group", f"{spec.sort_value} AS _value"]
        ranked_df = join_dimension(
            ranked_df.selectExpr("*", *join_key_exprs),
            rank_lookup_df,
            ["_group", "_value"],
            "left",
            spread_by=row_key,
            match_nulls=True,
            typical_facts=input_df.selectExpr(*join_key_exprs),
        ).drop("_group", "_value")
    return ranked_df
