"""Schemas and JSON value validation for REST API records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.datasets import LINEAGE_COLUMNS
from tillstar.functions.parsing import read_integer
from tillstar.operators.frames import evaluate_once
from tillstar.quality.feeds import INTEGER, TEXT
from tillstar.quality.quarantine import (
    to_quarantine_rows,
    sort_out,
    with_validation_results,
)
from tillstar.quality.rules import ValidationResult, Rule, max_length, required


@dataclass(frozen=True)
class ApiField:
    """A field of a JSON record, read from `alias` if the record has it, otherwise from `key`."""

    key: str
    type: str = TEXT
    alias: str | None = None
    optional: bool = False
    width: int | None = None

    @property
    def raw(self) -> str:
        """The name of the column holding the raw JSON value returned by `find`."""
        return f"_{self.key}"

    @property
    def text(self) -> str:
        """The name of the column holding the string value returned by `spell`."""
        return f"_{self.key}_text"

    def find(self) -> Column:
        """Extract the field's JSON value from the `record` column."""
        record = F.col("record")
        if self.alias is None:
            return record[self.key]
        has_alias = F.map_contains_key(record, self.alias)
        return F.when(has_alias, record[self.alias]).otherwise(record[self.key])

    def spell(self) -> Column:
        """Cast the JSON value to a string.

        Text fields accept only JSON strings, because no other JSON type can be cast to binary.
        """
        return (
            F.col(self.raw)
            .try_cast("binary" if self.type == TEXT else "string")
            .cast("string")
        )

    def read(self) -> Column:
        """Parse the typed value, or return null. Integers may be whole numbers or their strings."""
        raw, text = F.col(self.raw), F.col(self.text)
        if self.type == TEXT:
            return text
        # Spark parses numbers in scientific notation, such as 1e10, as doubles.
        as_double = raw.try_cast("double")
        is_whole = (F.schema_of_variant(raw) == "DOUBLE") & (
            as_double == F.rint(as_double)
        )
        as_bigint = F.when(
            is_whole & (as_double < 2.0**63), as_double.try_cast("bigint")
        )
        return F.coalesce(read_integer(text), as_bigint)

    def rules(self) -> list[Rule]:
        is_missing = f"{self.raw} IS NULL OR is_variant_null({self.raw})"
        type_rule = Rule(
            self.key, "wrong_type", f"{self.key} IS NOT NULL OR {is_missing}"
        )
        return [type_rule] if self.optional else [type_rule, required(self.key)]


@dataclass(frozen=True)
class ApiResource:
    """The record schema of one endpoint. Validation renames the `id` field to `id_name`."""

    entity: str
    id_name: str
    fields: tuple[ApiField, ...]

    @property
    def endpoint(self) -> str:
        return f"/{self.entity}"

    @property
    def types(self) -> dict[str, str]:
        """The column names and types of a valid record."""
        renames = {"id": self.id_name}
        return {renames.get(field.key, field.key): field.type for field in self.fields}

    def width_rules(self) -> list[Rule]:
        """Return the maximum length rules that a valid record must also pass to be staged."""
        return [
            max_length(field.key, field.width) for field in self.fields if field.width
        ]

    def validate(self, records_df: DataFrame) -> ValidationResult:
        """Split this endpoint's records into typed valid rows and invalid rows for quarantine."""
        return self.sort_out(self.judge(records_df))

    def judge(self, records_df: DataFrame) -> DataFrame:
        """Return all of this endpoint's records with typed columns and validation results."""
        endpoint_df = records_df.filter(F.col("endpoint") == self.endpoint)
        raw_df = endpoint_df.withColumns(
            {field.raw: field.find() for field in self.fields}
        )
        text_df = raw_df.withColumns(
            {field.text: field.spell() for field in self.fields}
        )
        parsed_df = evaluate_once(
            text_df, {field.key: field.read() for field in self.fields}
        )
        rules = [rule for field in self.fields for rule in field.rules()]
        as_json = F.expr("transform_values(record, (key, value) -> to_json(value))")
        validated_df = with_validation_results(
            parsed_df, rules, as_json
        ).withColumnRenamed("id", self.id_name)
        return validated_df.select(
            "fetch_id", "item_no", *self.types, "reasons", "record"
        )

    def sort_out(self, validated_df: DataFrame) -> ValidationResult:
        valid_df, invalid_df = sort_out(self._traced(validated_df), self.entity)
        return ValidationResult(valid_df.drop(*LINEAGE_COLUMNS), invalid_df)

    def turn_away(self, invalid_df: DataFrame, record: Column) -> DataFrame:
        """Convert invalid records to the quarantine schema."""
        return to_quarantine_rows(self._traced(invalid_df), self.entity, record)

    def _traced(self, records_df: DataFrame) -> DataFrame:
        """Add the lineage columns used by feeds, treating each fetch as a source file."""
        return records_df.selectExpr(
            "*",
            f"'{self.endpoint}#' || fetch_id AS source_file",
            "int(NULL) AS batch_id",
            "CAST(NULL AS timestamp_ntz) AS received_at",
            "bigint(item_no) AS row_id",
        )


# JSON keys, types and staging column widths for each API resource.
USERS = ApiResource(
    "users",
    "user_id",
    (
        ApiField("id", INTEGER),
        ApiField("name"),
        ApiField("username"),
        ApiField("email"),
        ApiField("phone", optional=True),
        ApiField("website", optional=True),
    ),
)
POSTS = ApiResource(
    "posts",
    "post_id",
    (
        ApiField("id", INTEGER),
        ApiField("user_id", INTEGER, alias="userId"),
        ApiField("title"),
        ApiField("body"),
    ),
)
COMMENTS = ApiResource(
    "comments",
    "comment_id",
    (
        ApiField("id", INTEGER),
        ApiField("post_id", INTEGER, alias="postId"),
        ApiField("name", width=500),
        ApiField("email", width=200),
        ApiField("body"),
    ),
)
RESOURCES = (USERS, POSTS, COMMENTS)
