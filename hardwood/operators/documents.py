"""Parse, validate and deduplicate downloaded documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from hardwood.functions.json_text import (
    with_pushdown_barrier,
    parse_json_strict,
    quote_numbers,
)
from hardwood.operators.key_set import KeySet
from hardwood.operators.ranking import first_per_group
from hardwood.session import materialize


@dataclass(frozen=True)
class DocumentKind:
    """Parsing and validation rules for one document type.

    ``subject`` lists the key columns that identify the downloaded resource. ``outline`` is the
    DDL schema of the relevant part of the JSON, and ``records`` is the SQL expression that
    extracts the records. A document is valid if it is well-formed and its records satisfy the
    SQL predicate ``usable``.
    """

    subject: tuple[str, ...]
    outline: str
    records: str
    usable: str
    numbers_as_written: bool = False


PLAY_BY_PLAY = DocumentKind(
    subject=("game_id",),
    outline="struct<game struct<actions array<string>>>",
    records="outline.game.actions",
    usable="size(records) > 0",
)

# Game logs, players and teams: an array of column headers, and rows of values in the same order.
# Array elements are read as strings and parsed separately, so a malformed one affects no others.
RESULT_SET = DocumentKind(
    subject=("league_id", "season"),
    outline="struct<resultSets array<string>>",
    records="from_json(get(outline.resultSets, 0), 'headers array<string>, rowSet array<string>')",
    usable="size(records.headers) > 0 AND size(records.rowSet) > 0",
    numbers_as_written=True,
)

SCHEDULE = DocumentKind(
    subject=("league_id", "season"),
    outline="struct<leagueSchedule struct<gameDates array<string>>>",
    records="""transform(
        outline.leagueSchedule.gameDates,
        listed -> from_json(listed, 'gameDate string, games array<string>'))""",
    usable="exists(records, listed -> size(listed.games) > 0)",
)

MATCHUP = DocumentKind(
    subject=("game_id",),
    outline="""struct<game struct<
        homeTeam struct<teamCity string, teamName string, teamTricode string>,
        awayTeam struct<teamCity string, teamName string, teamTricode string>>>""",
    records="outline.game",
    usable="records IS NOT NULL",
)


def with_records(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Add a parsed ``records`` column, which is null for invalid documents."""
    raw_json = (
        quote_numbers("raw_content") if kind.numbers_as_written else "raw_content"
    )
    return (
        documents.withColumn("outline", parse_json_strict(raw_json, kind.outline))
        .withColumn("records", with_pushdown_barrier(expr(kind.records)))
        .withColumn("records", expr(f"CASE WHEN {kind.usable} THEN records END"))
        .drop("outline")
    )


def parse_valid_documents(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return valid documents, including duplicates, with ``records`` replacing ``raw_content``."""
    return (
        with_records(documents, kind).filter("records IS NOT NULL").drop("raw_content")
    )


def deduplicate_documents(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Deduplicate documents by subject key and ingestion time."""
    return first_per_group(documents, [*kind.subject, "ingested_at"], ["ingested_at"])


def parse_latest_valid_documents(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return the latest valid document per subject key, with ``records`` replacing ``raw_content``.

    Older documents are parsed only if the latest is invalid. This fallback has no lookback limit.
    """

    def get_latest_per_key(df: DataFrame) -> DataFrame:
        return first_per_group(df, kind.subject, [desc("ingested_at")])

    latest_df = materialize(
        with_records(get_latest_per_key(documents), kind).drop("raw_content")
    )
    failed_keys = KeySet(latest_df.filter("records IS NULL").select(*kind.subject))
    if failed_keys.is_empty:
        return latest_df
    fallback_df = get_latest_per_key(
        parse_valid_documents(failed_keys.select(documents), kind)
    )
    return latest_df.filter("records IS NOT NULL").unionByName(fallback_df)


def unpack_result_set(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Explode parsed result sets into rows, extracting ``columns`` as strings.

    Columns are matched case-insensitively against each document's headers. A missing header or
    value yields null, and a row that is not an array yields all nulls. Document metadata columns
    and the lowercased ``headers`` are retained.
    """
    metadata_columns = [name for name in documents.columns if name != "records"]
    column_literals = ", ".join(f"'{name}'" for name in columns)
    indices_expr = f"transform(array({column_literals}), name -> int(array_position(headers, name)) - 1)"
    value_exprs = [
        f"get(cells, places[{index}]) AS `{name}`" for index, name in enumerate(columns)
    ]
    rows_expr = "transform(records.rowSet, text -> from_json(text, 'array<string>'))"
    return (
        documents.selectExpr(
            "*", "transform(records.headers, name -> lower(name)) AS headers"
        )
        .withColumn("places", expr(indices_expr))
        .selectExpr(
            *metadata_columns, "headers", "places", f"explode({rows_expr}) AS cells"
        )
        .selectExpr(*metadata_columns, "headers", *value_exprs)
    )
