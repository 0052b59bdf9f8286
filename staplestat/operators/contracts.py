"""Data contracts: an exact schema, row rules and a unique key, with all failures reported together.

A rule is any Boolean column, so callers can add their own. Nothing is coerced, trimmed or case-folded, and
a null breaks only a `not_null` rule.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staplestat.functions.prices import DAY_FIRST_PATTERN, MARKETS, parse_day_first
from staplestat.functions.text import full_match
from staplestat.operators.joins import union_all
from staplestat.sources import tables

# What a raw price and an archive digest must look like.
PRICE_PATTERN = "[0-9]+([.][0-9]+)?"
DIGEST_PATTERN = "[0-9a-f]{64}"

FAILURE_REASONS_DDL = (
    "array<struct<column_name: string, check_name: string, failed_value: string>>"
)

# The column in which `Contract.judged` notes the rules that a row breaks.
VIOLATIONS_COLUMN = "broken_rules"

_REQUIRED_TEXT = ("date", "state", "market", "commodity", "unit")
_REQUIRED_PROVENANCE = ("source_dataset_id", "source_file_sha256", "ingested_at")
_REPORT_DDL = "column_name string, check_name string, n_failed bigint, example string"

# A column, the check that it fails, and the type that was found.
SchemaProblem = tuple[str, str, str | None]


class ContractError(ValueError):
    """A table breaks its contract. The message lists every broken rule."""


@dataclass(frozen=True, eq=False)
class Rule:
    """`holds` is false on the rows that break the rule; null counts as kept."""

    column: str
    check: str
    holds: Column
    # For a rule that looks values up in another table: that table's one column, without repeats.
    members: DataFrame | None = None

    @property
    def is_broken(self) -> Column:
        return self.holds.eqNullSafe(False)


def not_null(column: str) -> Rule:
    """The value must be present. An empty string is."""
    return Rule(column, "not_null", F.col(column).isNotNull())


def pattern(column: str, regex: str) -> Rule:
    """The whole value must fit `regex`."""
    return Rule(column, "pattern", full_match(F.col(column), regex))


def one_of(column: str, values: Sequence) -> Rule:
    """The value must be one of a few constants."""
    return Rule(column, "allowed", F.col(column).isin(*values))


def listed_in(column: str, members: DataFrame) -> Rule:
    """The value must occur in the one column of `members`, a table of any size without repeats."""
    listed = f"_listed_{column}"
    return Rule(
        column,
        "allowed",
        F.col(column).isNull() | F.col(listed).isNotNull(),
        members.toDF(listed),
    )


def non_negative(column: str) -> Rule:
    """The value must be at least 0. NaN counts as missing and passes."""
    return Rule(column, "non_negative", F.col(column) >= 0)


def finite(column: str) -> Rule:
    """The value must not be infinite. NaN counts as missing and passes."""
    return Rule(column, "finite", F.abs(column) != float("inf"))


def real_date(column: str) -> Rule:
    """Text that has the shape of a date must name a day of the calendar."""
    is_day = parse_day_first(column).isNotNull()
    return Rule(
        column, "real_date", is_day | ~full_match(F.col(column), DAY_FIRST_PATTERN)
    )


@dataclass(frozen=True)
class Contract:
    """What a table must look like before it is stored or used."""

    name: str
    schema: str
    rules: Sequence[Rule]
    unique_key: Sequence[str] = ()

    def plus(self, *rules: Rule) -> "Contract":
        return replace(self, rules=[*self.rules, *rules])

    def schema_problems(self, table: DataFrame) -> list[SchemaProblem]:
        return schema_problems(table, self.schema)

    def with_verdict(self, table: DataFrame) -> DataFrame:
        """Every row, with `is_valid` saying that it keeps all row rules."""
        return self._with_members(table).select(
            *table.columns, (~self._any_broken()).alias("is_valid")
        )

    def accepted(self, table: DataFrame) -> DataFrame:
        """The rows that keep all row rules."""
        return (
            self._with_members(table).filter(~self._any_broken()).select(*table.columns)
        )

    def rejected(self, table: DataFrame) -> DataFrame:
        """The other rows, whole, each with the `reasons` for which it failed."""
        reasons = F.array(
            *[F.when(rule.is_broken, _failure_reason(rule)) for rule in self.rules]
        )
        failing = self._with_members(table).filter(self._any_broken())
        return failing.select(*table.columns, F.array_compact(reasons).alias("reasons"))

    def judged(
        self, table: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Every row with its `VERDICT`: a character for each rule that it breaks, so empty if it is valid.

        Store this where both the valid and the other rows are wanted, and no rule is evaluated twice. With `columns`,
        only their rules are applied; a later call for the others adds to the verdict.
        """
        rules = {
            mark: rule
            for mark, rule in self._by_mark().items()
            if columns is None or rule.column in columns
        }
        earlier = [name for name in table.columns if name == VIOLATIONS_COLUMN]
        verdict = F.concat_ws(
            "",
            *earlier,
            *[F.when(rule.is_broken, mark) for mark, rule in rules.items()],
        )
        joined = replace(self, rules=list(rules.values()))._with_members(table)
        return joined.select(
            *table.drop(VIOLATIONS_COLUMN).columns, verdict.alias(VIOLATIONS_COLUMN)
        )

    def explained(self, judged: DataFrame) -> DataFrame:
        """`judged` rows with the `reasons` of `rejected` in place of their verdict."""
        reasons = [
            F.when(F.col(VIOLATIONS_COLUMN).contains(mark), _failure_reason(rule))
            for mark, rule in self._by_mark().items()
        ]
        return judged.withColumn("reasons", F.array_compact(F.array(*reasons))).drop(
            VIOLATIONS_COLUMN
        )

    def failure_counts(self, n_rows: str) -> dict[str, Column]:
        """By 'column.check', aggregates that count the failures among `judged` rows, which each stand for `n_rows`."""
        totals = {
            f"{rule.column}.{rule.check}": F.sum(
                F.when(F.col(VIOLATIONS_COLUMN).contains(mark), F.col(n_rows))
            )
            for mark, rule in self._by_mark().items()
        }
        return {name: F.coalesce(total, F.lit(0)) for name, total in totals.items()}

    def report(
        self, table: DataFrame, source_problems: Sequence[SchemaProblem] = ()
    ) -> DataFrame:
        """One row per rule with `n_failed` and one failing `example`, also where nothing fails.

        Each schema problem adds a row, as do the `source_problems` of tables that this one was derived from. The
        rules of a missing or mistyped column cannot run and are left out.
        """
        problems = [*source_problems, *self.schema_problems(table)]
        unusable = {column for column, _, _ in problems}
        rules = [rule for rule in self.rules if rule.column not in unusable]
        lines = [(column, check, 1, found) for column, check, found in problems]
        lines += [(rule.column, rule.check, 0, None) for rule in rules]
        tallies = []
        if rules:
            # The outer form spares the scan a filter for empty lists, which would evaluate every rule again.
            failures = (
                replace(self, rules=rules)
                .rejected(table)
                .select(F.inline_outer("reasons"))
            )
            tallies.append(
                failures.withColumnRenamed("failed_value", "example").withColumn(
                    "n_failed", F.lit(1)
                )
            )
        if self.unique_key and unusable.isdisjoint(self.unique_key):
            label = ",".join(self.unique_key)
            lines.append((label, "unique", 0, None))
            tallies.append(self._repeated_keys(table, label))
        stacked = union_all(
            [tables.from_rows(table.sparkSession, lines, _REPORT_DDL), *tallies]
        )
        totals = F.sum("n_failed").alias("n_failed"), F.min("example").alias("example")
        return stacked.groupBy("column_name", "check_name").agg(*totals)

    def violations(self, table: DataFrame) -> list[str]:
        """One line of text per broken rule."""
        return _format_failures(self.report(table))

    def enforce(self, table: DataFrame) -> DataFrame:
        """Return `table` if it keeps the contract; otherwise raise one error that lists every broken rule."""
        self.raise_if_broken(self.report(table))
        return table

    def raise_if_broken(self, report: DataFrame) -> None:
        if violations := _format_failures(report):
            raise ContractError(
                "\n  ".join([f"The {self.name} breaks its contract:", *violations])
            )

    def _with_members(self, table: DataFrame) -> DataFrame:
        for rule in self.rules:
            if rule.members is not None:
                table = table.join(
                    rule.members,
                    F.col(rule.column) == F.col(rule.members.columns[0]),
                    "left",
                )
        return table

    def _by_mark(self) -> dict[str, Rule]:
        return {chr(ord("A") + number): rule for number, rule in enumerate(self.rules)}

    def _any_broken(self) -> Column:
        return reduce(or_, [rule.is_broken for rule in self.rules], F.lit(False))

    def _repeated_keys(self, table: DataFrame, label: str) -> DataFrame:
        repeated = (
            table.groupBy(*self.unique_key)
            .agg(F.count("*").alias("n_failed"))
            .filter("n_failed > 1")
        )
        example = F.concat_ws(",", *self.unique_key).alias("example")
        return repeated.select(
            F.lit(label).alias("column_name"),
            F.lit("unique").alias("check_name"),
            "n_failed",
            example,
        )


def _format_failures(report: DataFrame) -> list[str]:
    return sorted(
        f"{row.column_name} fails {row.check_name} {row.n_failed} time(s), for example {row.example!r}"
        for row in report.filter(F.col("n_failed") > 0).collect()
    )


def schema_problems(table: DataFrame, schema: str) -> list[SchemaProblem]:
    """Each missing, unexpected or mistyped column. Reads no data."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    found = dict(table.dtypes)
    return [
        *[(name, "missing_column", None) for name in expected if name not in found],
        *[
            (name, "unexpected_column", kind)
            for name, kind in found.items()
            if name not in expected
        ],
        *[
            (name, "type", kind)
            for name, kind in found.items()
            if expected.get(name, kind) != kind
        ],
    ]


def _failure_reason(rule: Rule) -> Column:
    return F.struct(
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.check).alias("check_name"),
        F.col(rule.column).cast("string").alias("failed_value"),
    )


def _provenance_rules(registry: DataFrame) -> list[Rule]:
    return [
        *map(not_null, _REQUIRED_PROVENANCE),
        pattern("source_file_sha256", DIGEST_PATTERN),
        listed_in("source_dataset_id", registry.select("dataset_id")),
    ]


def record_contract() -> Contract:
    """CSV records straight out of an archive. Their provenance was just computed and needs no check."""
    shapes = [
        pattern("date", DAY_FIRST_PATTERN),
        pattern("price", PRICE_PATTERN),
        one_of("market", MARKETS),
    ]
    return Contract(
        "raw table", tables.INGESTED_PRICES, [*map(not_null, _REQUIRED_TEXT), *shapes]
    )


def raw_contract(registry: DataFrame, schema: str = tables.RAW_PRICES) -> Contract:
    """A stored raw table. Only shapes are checked, so 31-02-2020 passes; `real_date` catches that."""
    return replace(record_contract(), schema=schema).plus(*_provenance_rules(registry))


def typed_rows_contract() -> Contract:
    """Typed single reports that are about to be stored as long price rows."""
    rules = [
        *map(not_null, _REQUIRED_TEXT),
        one_of("market", MARKETS),
        non_negative("price"),
    ]
    return Contract("table of typed price rows", tables.PRICE_FEED, rules)


def long_contract(registry: DataFrame) -> Contract:
    """The clean long table."""
    derived = [
        not_null("price_missing"),
        not_null("price_outlier"),
        non_negative("price_normalized"),
    ]
    rules = [*typed_rows_contract().rules, *_provenance_rules(registry), *derived]
    return Contract("long table", tables.LONG_PRICES, rules)


def wide_contract() -> Contract:
    """The wide panel. A margin may have any sign."""
    rules = [
        *map(not_null, tables.PANEL_KEY),
        non_negative("retail_price"),
        non_negative("wholesale_price"),
    ]
    return Contract(
        "wide table", tables.WIDE_PRICES, rules, unique_key=tables.PANEL_KEY
    )


def usable_report_contract() -> Contract:
    """What a report of the live feed needs in order to be placed in the panel. Its price may be missing."""
    rules = [
        *map(not_null, tables.LONG_KEY),
        one_of("market", MARKETS),
        non_negative("price"),
        finite("price"),
    ]
    return Contract("price feed", tables.PRICE_FEED, rules)
