"""Tests for source table binding, schema validation, cleaning, settings and shared storage."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet

from rollbook import Location, Rules, SourceError, bindings, build_extract, storage
from rollbook.plans.quality.loading import source_load
from rollbook.sources.schemas import SCHEMAS
from rollbook.sources.tables import Tables, bindings_from_toml
from tests.support import to_multiset, run_sql, write_rows

VISA_ROW = (1, 2, None, datetime(2020, 1, 2, 3, 4, 5), None)


def read_visas(spark, binding):
    df = Tables(spark, {"visas": binding}).read("visas")
    assert df.dtypes == [(c.name, c.dataType.simpleString()) for c in SCHEMAS["visas"]]
    return [tuple(row) for row in df.collect()]


@pytest.fixture
def visas(spark, tmp_path):
    path = str(tmp_path / "visas.parquet")
    write_rows(
        path, "visas", [dict(zip(SCHEMAS["visas"].names, VISA_ROW), visa_type="")]
    )
    return spark.read.parquet(path)


@pytest.mark.parametrize("reading", ["read", "stream"])
def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path, reading):
    parquet.write_table(
        pa.table({"person_id": ["1"], "list_no": [1]}), tmp_path / "list.parquet"
    )
    tables = Tables(spark, {"study_cohort": str(tmp_path / "list.parquet")})
    errors = "column person_id is string but must be bigint; column study_id is missing"
    with pytest.raises(
        SourceError, match=f"study_cohort does not fit its schema: {errors}"
    ):
        getattr(tables, reading)("study_cohort")


@pytest.mark.parametrize(
    ("table", "column"),
    [
        *(("visas", c) for c in ("visa_type", "seq_no", "expire_date")),
        ("account_txns", "amount"),
    ],
)
def test_schema_error_identifies_later_part_file_with_missing_column(
    spark, messy, tmp_path, table, column
):
    arrow_table = parquet.read_table(f"{messy}/{table}.parquet")
    parts_dir = tmp_path / "two parts"
    parts_dir.mkdir()
    for name in ("a", "b"):
        parquet.write_table(arrow_table, parts_dir / f"{name}.parquet")
    source = bindings(messy) | {table: str(parts_dir)}
    assert Tables(spark, source).read(table).count() == 2 * len(arrow_table)

    parquet.write_table(arrow_table.drop_columns(column), parts_dir / "c.parquet")
    for job in (source_load, build_extract):
        with pytest.raises(
            SourceError, match=f"column {column} is missing from .*/c.parquet"
        ):
            job(spark, source)


def test_extract_fails_on_missing_table(spark, messy, tmp_path):
    with pytest.raises(SourceError, match="cannot open the table phones"):
        build_extract(spark, bindings(messy) | {"phones": str(tmp_path / "nowhere")})
    with pytest.raises(SourceError, match="no location is given"):
        build_extract(spark, {})


def test_read_applies_column_mapping_and_ignores_extra_columns(spark, visas, tmp_path):
    renamed_df = visas.selectExpr("0 AS extra", "*").withColumnRenamed(
        "person_id", "HOLDER"
    )
    renamed_df.write.orc(str(tmp_path / "orc"))
    location = Location(
        str(tmp_path / "orc"), format="orc", columns={"person_id": "holder"}
    )
    assert read_visas(spark, location) == [VISA_ROW]


def test_reads_from_catalog_table_or_dataframe(spark, visas):
    visas.createOrReplaceTempView("visa_view")
    assert (
        read_visas(spark, Location(table="visa_view"))
        == read_visas(spark, visas)
        == [VISA_ROW]
    )


def test_csv_columns_are_cast_only_when_convert_is_enabled(spark, tmp_path):
    path = tmp_path / "visas.csv"
    path.write_text(
        ",".join(SCHEMAS["visas"].names) + '\n1,2,"",2020-01-02 03:04:05,\n'
    )
    csv_kwargs = {"path": str(path), "format": "csv", "options": {"header": "true"}}
    assert read_visas(spark, Location(**csv_kwargs, convert=True)) == [VISA_ROW]
    with pytest.raises(SourceError, match="seq_no is string"):
        read_visas(spark, Location(**csv_kwargs))


def test_source_load_writes_cleaned_tables_and_overwrites_on_rerun(
    spark, messy, tmp_path
):
    first_result = to_multiset(source_load(spark, messy, str(tmp_path)))
    assert to_multiset(source_load(spark, messy, str(tmp_path))) == first_result
    columns = "person_id, nullif(line1, '') AS line1, nullif(zip, '') AS zip"
    _, expected = run_sql(messy, f"SELECT {columns} FROM addresses")
    loaded_df = Tables(spark, tmp_path).raw("addresses")
    assert to_multiset(loaded_df.select("person_id", "line1", "zip")) == to_multiset(
        expected
    )
    with pytest.raises(SourceError, match="would replace the tables"):
        source_load(spark, str(tmp_path), tmp_path.as_uri())


def test_settings_are_read_from_toml(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('institution_id = 7\nvisa_cutoff = 2020-01-01\nin_state = ["R"]')
    expected = Rules(institution_id=7, visa_cutoff=date(2020, 1, 1), in_state=("R",))
    assert Rules.from_toml(path) == expected

    path.write_text('folder = "/data"\n[visas]\ntable = "records.visas"')
    table_bindings = bindings_from_toml(path)
    assert table_bindings["visas"] == Location(table="records.visas")
    assert table_bindings["phones"] == "/data/phones.parquet"
    with pytest.raises(ValueError, match="unknown settings: folder, visas"):
        Rules.from_toml(path)


@pytest.mark.parametrize(
    "setting",
    [
        {"in_state": "1B"},
        {"in_state": (1,)},
        {"male": ""},
        {"institution_id": "7"},
        {"white": "1"},
    ],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        Rules(**setting)


def test_materialize_writes_to_checkpoint_dir(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({storage.CHECKPOINT_SETTING: str(tmp_path)})
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_temp_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "spark.unset.setting")
    monkeypatch.setattr(storage, "runs_locally", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="a folder that all executors share"):
        storage.create_temp_folder(spark, "anything")


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    unrelated_file = Path(tmp_path / "out [1]" / "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(
        FileExistsError, match=re.escape("out [1] was not written by rollbook")
    ):
        storage.get_overwrite_writer(spark.range(1), str(unrelated_file.parent))
    assert unrelated_file.read_text() == "keep"
