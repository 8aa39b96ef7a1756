"""End-to-end CLI tests, from an empty directory to exported files."""

from claimspark.cli import main
from claimspark.schemas import CLAIMS
from claimspark.sources.store import Store
from tests.builders import claim, drg, make_message, provider, write_data_dir


def test_generate_report_and_export(spark, tmp_path, capsys):
    store_arg = f"--store={tmp_path}/store"
    assert main(["generate", store_arg]) == 0
    assert main(["report", store_arg, f"--out={tmp_path}/reports"]) == 0
    assert main(["export", store_arg, f"--out={tmp_path}/bi"]) == 0
    assert (
        main(["query", "--name=costliest_diagnosis", f"--data={tmp_path}/store"]) == 0
    )

    stdout = capsys.readouterr().out
    for expected in (
        "providers: 50 rows",
        "readmission_hotspot",
        "Claims_Flat: 1,000 rows",
    ):
        assert expected in stdout
    assert "Cardiovascular" in stdout.rpartition("costliest_diagnosis")[2]


def test_load_upsert_and_run_sql(spark, tmp_path, capsys):
    data_dir = write_data_dir(
        tmp_path / "in",
        claims=[claim("C1")],
        providers=[provider("P1")],
        claim_feed=[make_message(1, "FROM_FEED")],
    )
    script = tmp_path / "ask.sql"
    script.write_text("SELECT max(claim_id) FROM claims;")
    store_arg = f"--store={tmp_path}/store"
    main(
        [
            "load",
            store_arg,
            *(
                f"--{name}={data_dir}/{name}.parquet"
                for name in ("claims", "providers")
            ),
        ]
    )
    main(["upsert", store_arg, f"--data={data_dir}"])
    main(["sql", store_arg, f"--out={tmp_path}/results", f"--script={script}"])
    main(["tables", store_arg])
    main(["compact", store_arg])

    stdout = capsys.readouterr().out
    for expected in ("Applied months: 2025-01", "FROM_FEED", "superseded:"):
        assert expected in stdout


def test_ingest_stages_valid_rows_and_rejects_malformed_lines(spark, tmp_path):
    csv_path = tmp_path / "delivery.csv"
    csv_path.write_text(
        f"{','.join(CLAIMS.names)}\nC1,P1,070,a,b,1,2,3,4,0,85+,2024\nTRAILER\n"
    )
    main(["ingest", "--table=claims", f"--files={csv_path}", f"--out={tmp_path}/out"])
    output = Store(spark, f"{tmp_path}/out")
    assert output.read("staged_claims").first().drg_code == "070"
    assert output.read("rejected_claim_lines").first()[:3] == (
        3,
        "delivery.csv",
        "TRAILER",
    )


def test_deliver_loads_csv_files_into_store(spark, tmp_path, capsys):
    data_dir = write_data_dir(tmp_path / "in", drg_catalog=[drg("070")])
    (tmp_path / "claims.csv").write_text("NEW,P9,70,a,b,1,4,3,2,0,85+,2024\n")
    (tmp_path / "providers.csv").write_text("P9,Mercy,OH,Specialty,50\n")
    store_arg = f"--store={tmp_path}/store"
    main(["generate", store_arg, "--claims=10"])
    file_args = [f"--{name}={tmp_path}/{name}.csv" for name in ("claims", "providers")]
    main(
        ["deliver", store_arg, *file_args, f"--catalog={data_dir}/drg_catalog.parquet"]
    )
    assert "claims.csv| loaded|" in capsys.readouterr().out
    assert Store(spark, f"{tmp_path}/store").read("claims").count() == 11


def test_missing_store_fails_with_path_in_error(spark, tmp_path, capsys):
    assert main(["report", f"--store={tmp_path}/nothing", f"--out={tmp_path}/out"]) == 1
    assert f"{tmp_path}/nothing" in capsys.readouterr().err


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "yearly_trends: Volume, payments" in capsys.readouterr().out
