"""Tests for batch job output after reruns, rejected input, interruptions and late messages."""

from collections import Counter

import pandas as pd
import pytest

from claimspark.jobs import ingest
from claimspark.jobs.live_summary import LiveStateSummary, refresh_state_summary
from claimspark.jobs.sql_script import (
    STANDARD_REPORTS,
    run_sql,
    run_sql_script,
    split_statements,
)
from claimspark.plans import queries
from claimspark.sources.tables import read_tables
from tests.builders import (
    make_dirty_tables,
    make_provider_change,
    claim,
    lines,
    make_message,
    provider,
    table,
    write_data_dir,
)
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("in"), **make_dirty_tables(2))


def stored(store, table_name, *columns):
    return sorted(collect_rows(store.read(table_name).select(*columns)), key=repr)


def test_standard_sql_reports_match_dataframe_queries(spark, awkward_dir):
    results = run_sql(
        *read_tables(spark, awkward_dir, "claims", "providers"), STANDARD_REPORTS
    )
    query_fns = (
        queries.readmissions_by_state,
        queries.cost_by_diagnosis,
        queries.provider_type_performance,
        queries.readmissions_by_age,
        queries.yearly_trends,
        queries.top_cost_providers,
    )
    for result, query_fn in zip(results, query_fns, strict=True):
        expected = query_fn(spark, awkward_dir)
        assert (result.dtypes, collect_rows(result)) == (
            expected.dtypes,
            collect_rows(expected),
        )


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT ';', \";\", 'it''s;', 'a\\';' AS `x;y`",
        "SELECT r'\\', ';'",
        "SELECT 1 -- don't; stop\n + 1",
        "/* outer /* inner; */ it's; */ SELECT /*+ COALESCE(1) */ '--', '/*'",
    ],
)
def test_split_statements_ignores_semicolons_in_strings_and_comments(statement):
    script = f"{statement};;\n SELECT 2; -- only a comment;\n/* ; */"
    assert split_statements(script) == [statement, "SELECT 2"]
    assert split_statements(statement) == [statement]


def test_sql_script_overwrites_all_previous_results(spark, awkward_dir, tmp_path):
    run_sql_script(spark, awkward_dir, str(tmp_path), "SELECT 1; SELECT 2; SELECT 3")
    script = "CREATE OR REPLACE TEMP VIEW v AS FROM providers; SELECT count(*), count(*) FROM v"
    output = run_sql_script(spark, awkward_dir, str(tmp_path), script)
    assert list(output.tables) == ["statement_2"]
    assert collect_rows(output.read("statement_2")) == [(25, 25)]


def test_sql_script_writes_duplicate_column_names_and_unsupported_types(
    spark, awkward_dir, tmp_path
):
    script = "SELECT 1 a, 2 a, 3 a_2; SELECT make_interval(1, 2) `x.y`, NULL n, array(NULL) l"
    output = run_sql_script(spark, awkward_dir, str(tmp_path), script)
    assert [output.read(name).first().asDict() for name in output.tables] == [
        {"a": 1, "a_2_2": 2, "a_2": 3},
        {"x.y": "1 years 2 months", "n": None, "l": "[null]"},
    ]


def test_ingest_keeps_first_valid_row_per_provider(spark, tmp_path):
    # Synthetic provider CSV with deliberately invalid lines.
    csv_lines = [
        "P1,Bad,OH,A,many",
        "P1,First,OH,A,1",
        "P1,Second,OH,A,2",
        ",No Id,OH,A,3",
        '"P2,x',
    ]
    output = ingest.ingest_providers(
        table(spark, "provider_csv", lines(csv_lines)), str(tmp_path)
    )
    assert collect_rows(output.read("providers")) == [("P1", "First", "OH", "A", 1)]
    assert sorted(collect_rows(output.read("rejected_provider_lines"))) == [
        (1, "a.csv", csv_lines[0], "number", "bed_count"),
        (3, "a.csv", csv_lines[2], "repeated_key", None),
        (4, "a.csv", csv_lines[3], "null_key", None),
        (5, "a.csv", csv_lines[4], "quoting", None),
    ]


def test_valid_and_quarantined_rows_reconcile_with_input(spark, awkward_dir, tmp_path):
    raw_lines, claims = read_tables(spark, awkward_dir, "claim_csv", "claims")
    output = ingest.ingest_claims(raw_lines, str(tmp_path))
    counts = [
        output.read(name).count() for name in ("staged_claims", "rejected_claim_lines")
    ]
    assert min(counts) > 0 and sum(counts) == 300

    output = ingest.validate_claims(claims, str(tmp_path))
    combined_df = output.read("clean_claims").union(
        output.read("quarantined_claims").drop("broken_rules")
    )
    assert Counter(collect_rows(combined_df)) == Counter(collect_rows(claims))


def test_live_summary_retracts_superseded_and_voided_rows(spark, tmp_path):
    def read_volumes():
        return stored(
            summary.store, "summary_by_state", "state", "total_claims", "total_patients"
        )

    claims = table(
        spark, "claims", [claim("C1"), claim("C2"), claim("C3", provider_id="P2")]
    )
    summary = LiveStateSummary(claims, str(tmp_path))
    summary.start(table(spark, "providers", [provider("P1")]))
    assert read_volumes() == [("OH", 2, 20)]

    first_batch = [make_message(1, "C1", at=1, total_discharges=70)]
    second_batch = [
        make_message(2, "C1", at=2, total_discharges=None),
        make_message(3, "C2", is_void=True),
    ]
    for batch, expected in (
        (first_batch, 80),
        (second_batch, None),
        (first_batch + second_batch, None),
    ):
        summary.apply_claim_changes(table(spark, "claim_feed", batch))
        assert read_volumes() == [("OH", 2 if expected else 1, expected)]

    provider_changes = [
        make_provider_change(2, "P1", 2, state="MA"),
        make_provider_change(3, "P2", 2),
    ]
    for batch in (
        provider_changes,
        [make_provider_change(9, "P1", 1, state="NY"), *provider_changes],
    ):
        summary.apply_provider_changes(table(spark, "provider_feed", batch))
        assert read_volumes() == [("MA", 1, None), ("OH", 1, 10)]


def test_summary_is_rebuilt_when_unversioned_input_directory_changes(spark, tmp_path):
    for count in (1, 3):
        claims = [claim(f"C{number}") for number in range(count)]
        data_dir = write_data_dir(
            tmp_path / "in put", claims=claims, providers=[provider("P1")]
        )
        summary = refresh_state_summary(spark, data_dir, data_dir, f"{tmp_path}/out")
        assert summary.read().first().total_claims == count
