"""Tests for the table store, file formats, strict CSV parsing and synthetic data generators."""

import csv
import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from claimspark.schemas import PROVIDERS
from claimspark.session import create_small_df
from claimspark.sources import files
from claimspark.sources.catalog import drg_catalog
from claimspark.sources.csv_lines import malformed, parse_lines, read_lines
from claimspark.sources.formats import MissingTableError, save
from claimspark.sources.scratch import (
    materialize,
    releasing_scratch,
    create_scratch_dir,
)
from claimspark.sources.store import Store
from claimspark.sources.synthetic import (
    generate_claims,
    generate_claims_for,
    generate_providers,
)
from claimspark.sources.tables import read_table, scan_claims, scan_providers
from tests.builders import claim, lines, provider, table
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import counted_work


def test_failed_write_commits_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path)).publish(
        {"a": spark.range(1), "b": spark.range(2)}, run=1
    )
    with pytest.raises(ZeroDivisionError), store.new_edition(run=2) as txn:
        txn.write("a", spark.range(5))
        txn.write("b", spark.range(1 // 0))
    for view in (store, Store(spark, str(tmp_path))):
        assert (view.read("a").count(), view.read("b").count(), view.notes) == (
            1,
            2,
            {"run": 1},
        )


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.publish({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        second.publish({"a": spark.range(2)})
    assert Store(spark, str(tmp_path)).read("a").count() == 1


def test_replaced_partitions_are_kept_on_disk_and_listed_as_superseded(spark, tmp_path):
    def make_df(*rows):
        return create_small_df(spark, rows, "year long, name string")

    (tmp_path / "1-notes").mkdir()
    store = Store(spark, str(tmp_path))
    with store.new_edition() as txn:
        txn.write(
            "t", make_df((1, "old"), (2, "old"), (None, "old")), partition_by="year"
        )
    with store.new_edition() as txn:
        txn.replace_partitions("t", make_df((2, "new")), [2, None])

    assert_same_rows(collect_rows(store.read("t")), [(1, "old"), (2, "new")])
    superseded = [Path(folder) for folder in store.superseded_folders()]
    assert [folder.name for folder in superseded] == [
        "year=2",
        "year=__HIVE_DEFAULT_PARTITION__",
    ]
    assert all(folder.exists() for folder in superseded)


def make_store_with_changes(spark, store_dir, *batches: list[tuple]) -> Store:
    """Create a store with ids 0 to 19,999 in two partitions, then upsert each batch.

    Batches contain (id, year) rows. A year of 0 marks a delete.
    """
    store = Store(spark, str(store_dir))
    with store.new_edition() as txn:
        base_df = spark.range(20_000, numPartitions=1).selectExpr(
            "id", "1 + id % 2 AS year"
        )
        txn.write("t", base_df, partition_by="year")
    for batch in batches:
        with store.new_edition() as txn:
            changes_df = create_small_df(spark, batch, "id long, year long").coalesce(1)
            txn.amend("t", changes_df, "id", is_removed="year = 0")
    return store


def test_latest_change_per_key_survives_merge_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("claimspark.sources.store._MAX_CHANGE_FOLDERS", 2)
    store = make_store_with_changes(
        spark, tmp_path, [(0, 0), (2, 3)], [(0, 4), (4, 3)], [(4, 0), (-1, None)]
    )
    expected = [(-1, None), (0, 4), (1, 2), (2, 3), (3, 2)]
    assert len(store.tables["t"].changes) == 2
    assert (
        sorted(collect_rows(Store(spark, str(tmp_path)).read("t").where("id < 5")))
        == expected
    )

    unchanged_path = next(path for path in store.paths("t") if path.endswith("year=2"))
    with store.new_edition() as txn:
        txn.amend("t", spark.range(20_000, 40_000).selectExpr("id", "1L AS year"), "id")
    assert not store.tables["t"].changes and unchanged_path in store.paths("t")
    assert sorted(collect_rows(store.read("t").where("id < 5"))) == expected


@pytest.mark.parametrize("bitmap_words", [1, 1 << 22])
def test_merges_changes_too_large_to_broadcast(
    scattered, tmp_path, monkeypatch, bitmap_words
):
    monkeypatch.setattr("claimspark.operators.joins._BITMAP_WORDS", bitmap_words)
    store = make_store_with_changes(
        scattered, tmp_path, [(0, 0), (2, 3), (5, 4)], [(2, 4), (-1, None)]
    )
    expected = {key: 1 + key % 2 for key in range(1, 20_000)} | {2: 4, 5: 4, -1: None}
    assert store.tables["t"].changes
    assert sorted(collect_rows(store.read("t"))) == sorted(expected.items())


def test_expire_skips_key_lookup_in_partitions_already_being_rewritten(spark, tmp_path):
    store = make_store_with_changes(spark, tmp_path, [(0, 2), (1, 1), (2, 0)])
    with counted_work(spark) as metrics:
        store.expire()
    assert 20_000 <= metrics["rows_read"] < 20_100
    assert sorted(collect_rows(store.read("t").where("id < 4"))) == [
        (0, 2),
        (1, 1),
        (3, 2),
    ]


@pytest.mark.parametrize(
    "batch, kept_folders",
    [
        ([], 3),
        ([(1, 0)], 2),
        ([(2, 0)], 2),
        ([(2, None)], 1),
        ([(1, 2), (None, 3), (9, 0)], 1),
    ],
)
def test_expire_compacts_null_and_duplicate_keys_like_merge_on_read(
    scattered, tmp_path, batch, kept_folders
):
    rows = [(1, None), (2, 1), (2, 1), (None, 1), (3, 2), (3, 2)]
    schema = "id long, year long"
    store = Store(scattered, str(tmp_path))
    with store.new_edition() as txn:
        txn.write("t", create_small_df(scattered, rows, schema), partition_by="year")
        original_paths = set(txn.paths("t"))
        txn.amend(
            "t", create_small_df(scattered, batch, schema).coalesce(1), "id", "year = 0"
        )
    store.expire()

    changed_keys = {key for key, _ in batch} - {None}
    expected = [row for row in rows if row[0] not in changed_keys] + [
        r for r in batch if r[1] != 0
    ]
    assert_same_rows(collect_rows(store.read("t")), expected)
    assert len(original_paths.intersection(store.paths("t"))) == kept_folders


def test_expire_preserves_current_rows_and_unmanaged_files(spark, tmp_path):
    store = make_store_with_changes(spark, tmp_path, [(0, 0), (2, 3)])
    replaced_dir = Path(store.paths("t")[0])
    unmanaged_files = [tmp_path / "README", replaced_dir / "_notes.txt"]
    for file in unmanaged_files:
        file.write_text("not the store's")
    rows_before = collect_rows(store.read("t"))
    stale_store = Store(spark, str(tmp_path))

    assert store.expire() == [str(replaced_dir)]

    assert_same_rows(collect_rows(Store(spark, str(tmp_path)).read("t")), rows_before)
    assert store.read_all_files("t").count() == len(rows_before)
    assert all(file.exists() for file in unmanaged_files)
    assert [file.name for file in tmp_path.glob("_editions/[0-9]*")] == [
        "0000000003.json"
    ]
    remaining_paths = sorted(tmp_path.rglob("*"))
    store.expire()
    assert sorted(tmp_path.rglob("*")) == remaining_paths
    with pytest.raises(FileExistsError):
        stale_store.publish({"u": spark.range(1)})


def test_expire_reports_but_does_not_delete_files_from_previous_runs(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path)).publish({"a": spark.range(1)})
    previous_dirs = [str(*tmp_path.glob("000001-*"))]
    existing_paths = set(tmp_path.rglob("*"))
    monkeypatch.setattr(files, "_made_in_this_run", set())
    assert store.publish({"a": spark.range(2)}).expire() == previous_dirs
    assert existing_paths < set(tmp_path.rglob("*"))


def test_missing_table_error_includes_path(spark, tmp_path):
    missing_path = str(tmp_path / "nowhere")
    with pytest.raises(MissingTableError, match=missing_path):
        read_table(spark, missing_path, "claims")
    with pytest.raises(MissingTableError, match=missing_path):
        Store(spark, missing_path).read("claims_flat")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_file = materialize(spark.range(3)).inputFiles()[0]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in scratch_file


def test_scoped_scratch_tables_are_deleted_on_context_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with releasing_scratch():
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert unscoped_df.count() == 3
    assert scoped_files and not any(
        files.SharedPath(spark, path).exists() for path in scoped_files
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "table")


@pytest.mark.parametrize("file_format", ["parquet", "csv", "orc", "json"])
def test_claims_round_trip_in_every_format(spark, tmp_path, file_format):
    claims = table(
        spark, "claims", [claim("C1", drg_code="070", avg_covered_charges=12345678.9)]
    )
    save(claims, str(tmp_path / "claims"), file_format)
    assert collect_rows(
        scan_claims(spark, str(tmp_path / "claims"), file_format)
    ) == collect_rows(claims)


def test_csv_round_trips_special_characters_with_spark_and_stdlib_readers(
    spark, tmp_path
):
    # Synthetic names built from characters that stress CSV quoting and encoding.
    rng = random.Random(5)
    names = [
        "".join(rng.choices('a ,"\\\n\r\t#é🏥 ', k=rng.randint(1, 6)))
        for _ in range(2000)
    ]
    providers = table(
        spark, "providers", [provider(name, provider_name=name) for name in names]
    )
    save(providers, str(tmp_path / "out"), "csv")

    loaded_df = scan_providers(spark, str(tmp_path / "out"), "csv")
    assert_same_rows(collect_rows(loaded_df), collect_rows(providers))
    assert loaded_df.count() == loaded_df.where("bed_count = 100").count() == len(names)
    assert set(collect_rows(loaded_df.select("bed_count", "state"))) == {(100, "OH")}
    parsed_names = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            parsed_names += [record["provider_name"] for record in csv.DictReader(file)]
    assert sorted(parsed_names) == sorted(names)


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "p.csv").write_bytes(
        f"{','.join(PROVIDERS.names)}\r\nP1,a,OH,b,7\r\n".encode()
    )
    assert collect_rows(scan_providers(spark, str(tmp_path), "csv")) == [
        ("P1", "a", "OH", "b", 7)
    ]


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    (tmp_path / "p.csv").write_text(",".join(PROVIDERS.names) + "\nP1,a,OH,b,7" * 1000)
    providers = scan_providers(session, str(tmp_path), "csv", multiLine=False)
    counts = providers.selectExpr(
        "count(*)", "count(DISTINCT _metadata.file_block_start)"
    ).first()
    assert tuple(counts) == (1000, 13)


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    header = "provider_id,state,provider_name,provider_type,bed_count"
    (tmp_path / "p.csv").write_text(f"{header}\nP1,OH,a,b,7\n")
    with pytest.raises(Exception, match="p.csv"):
        scan_providers(spark, str(tmp_path), "csv").collect()


def test_strict_csv_parser_accepts_valid_lines_and_flags_malformed_lines(spark):
    # Synthetic edge cases, including deliberately malformed lines.
    long_text = 'x""y,' * 40_000
    valid_cases = {
        "070,-5,1.5": ("070", -5, 1.5),
        '"a,""b""","7","-2E+3"': ('a,"b"', 7, -2000.0),
        '"",,""': (None, None, None),
        '"""",0,1e-999': ('"', 0, 0.0),
        " a\\ $1 ,999999999999999999,3": (" a\\ $1 ", 10**18 - 1, 3.0),
        f'"{long_text}",1,1': (long_text.replace('""', '"'), 1, 1.0),
    }
    malformed_cases = {
        **dict.fromkeys(
            ['"a,1,1', 'a"b,1,1', '"a"b,1,1', ' "a",1,1', '"'], ("quoting", None)
        ),
        **dict.fromkeys(["a,1", "a,x,1,", " ", '"a,1,1"'], ("field_count", None)),
        **{
            f"a,{n},x": ("number", "n")
            for n in ("1.0", "+1", " 1", "1" * 19, "١", "1 ")
        },
        **{f"a,1,{x}": ("number", "x") for x in ("NaN", "1e999", "9" * 400, ".5")},
        **{f"a,1,{x}": ("number", "x") for x in ("5.", '"1,2"', "1d")},
    }
    lines_df = table(
        spark, "claim_csv", lines(["name,n,x", "", *valid_cases, *malformed_cases])
    )
    schema = create_small_df(spark, [], "name string, n long, x double").schema
    rows = parse_lines(lines_df, schema).collect()
    assert {
        row.line: (row.name, row.n, row.x) for row in rows if not row.reason
    } == valid_cases
    assert {
        row.line: (row.reason, row.bad_column) for row in rows if row.reason
    } == malformed_cases
    assert {row.line for row in malformed(lines_df, schema).collect()} == set(
        malformed_cases
    )


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    lines_by_file = {
        "b.csv": [f"b{n}" for n in range(900)],
        "a.csv": ["first", "", "third"],
    }
    for name, contents in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(contents))
    expected = [
        (name, line) for name in sorted(lines_by_file) for line in lines_by_file[name]
    ]
    actual = sorted(collect_rows(read_lines(session, str(tmp_path))))
    assert actual == [(number, *row) for number, row in enumerate(expected, start=1)]


def test_generated_providers_have_expected_ids_and_distributions(spark):
    pdf = generate_providers(spark, 12_000).toPandas()
    assert pdf.provider_id.tolist() == [f"P{number:04d}" for number in range(1, 12_001)]
    assert pdf.provider_name[6] == f"Hospital 7 - {pdf.state[6]}"
    assert (pdf.bed_count.min(), pdf.bed_count.max()) == (50, 800)
    for column, cardinality in (("state", 10), ("provider_type", 4)):
        std_error = math.sqrt((cardinality - 1) / cardinality**2 / len(pdf))
        assert (
            abs(pdf[column].value_counts(normalize=True) - 1 / cardinality).max()
            < 5 * std_error
        )


def test_generated_claims_follow_pricing_rules(spark):
    catalog = drg_catalog(spark)
    claims = generate_claims(catalog, 20_000, provider_count=40, seed=7)
    pdf = (
        claims.join(generate_providers(spark, 40, seed=7), "provider_id")
        .join(catalog, ["drg_code", "drg_description", "diagnosis_category"])
        .toPandas()
    )
    assert pdf.claim_id.nunique() == 20_000 and pdf.notna().all(axis=None)
    assert (pdf.provider_id.nunique(), pdf.drg_code.nunique()) == (40, 10)

    uplift = (pdf.provider_type == "Teaching Hospital") * 0.3 + 1
    uniform_samples = [
        (pdf.avg_covered_charges / pdf.base_charge / uplift, 0.8, 1.4),
        (pdf.avg_total_payments / pdf.base_pay / uplift, 0.75, 1.2),
        (pdf.avg_medicare_payment / pdf.avg_total_payments, 0.75, 0.9),
        (pdf.total_discharges, 10, 300),
        (pdf.discharge_year, 2021, 2023),
    ]
    for values, low, high in uniform_samples:
        assert (values.min(), values.max()) == pytest.approx((low, high), abs=1e-3)
        assert abs(values.mean() - (low + high) / 2) < 5 * values.sem()
    base_readmissions = pdf.total_discharges * (
        pdf.diagnosis_category.isin(["Cardiovascular", "Infectious"]) * 0.1 + 0.1
    )
    assert pdf.readmitted_30day.between(
        base_readmissions * 0.5 - 1, base_readmissions * 1.5
    ).all()


def test_claim_generation_supports_arbitrary_providers_in_any_order(spark, scattered):
    rows = [provider(" x"), provider("", provider_type=None)]
    rows.append(provider("007", provider_type="Teaching Hospital"))
    claims_df, reordered_df = (
        generate_claims_for(
            table(session, "providers", provider_rows), drg_catalog(session), 3000
        )
        for session, provider_rows in ((spark, rows), (scattered, rows[::-1]))
    )
    assert sorted(collect_rows(claims_df)) == sorted(collect_rows(reordered_df))

    pdf = claims_df.join(
        drg_catalog(spark).select("drg_code", "base_charge"), "drg_code"
    ).toPandas()
    factors = (pdf.avg_covered_charges / pdf.base_charge).groupby(pdf.provider_id)
    assert factors.max().to_dict() == pytest.approx(
        {" x": 1.4, "": 1.4, "007": 1.82}, abs=0.01
    )
    assert factors.size().between(900, 1100).all()
