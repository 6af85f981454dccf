"""Tests that splits, folds, samples and scaling produce exact sizes and are deterministic for the same rows."""

import json
import math
import statistics
from collections import Counter
from fractions import Fraction

import pytest

from grainmill.errors import ConfigurationError, MissingInputError, UnusableDataError
from grainmill.layout import GRAINS
from grainmill.models.dataset import Dataset
from grainmill.operators.scaling import Scaler
from grainmill.plans import exploration, preparation
from grainmill.sources.schemas import ASSEMBLED_SCHEMA
from grainmill.sources.tables import read_csv
from grainmill.statements import sql_statements
from tests.support import (
    assert_same_rows,
    append_input_file,
    read_input,
    to_records,
    run_sql,
    to_sorted_tuples,
)


def _clean_grains(data_dir: str) -> dict[int, dict]:
    return {
        row["grain_id"]: row
        for row in to_records(run_sql(sql_statements()["clean_grains"], data_dir))
    }


def _assert_exact_quotas(rows: list[dict], label_col: str) -> None:
    class_counts = Counter(row[label_col] for row in rows)
    train_counts = Counter(row[label_col] for row in rows if row["split"] == "train")
    train_size = len(rows) - math.ceil(len(rows) / 5)
    quotas = {
        label: Fraction(count * train_size, len(rows))
        for label, count in class_counts.items()
    }
    extra_counts = {
        label: train_counts[label] - math.floor(quota)
        for label, quota in quotas.items()
    }
    assert {row["split"] for row in rows} <= {"train", "test"}
    assert train_counts.total() == train_size and set(extra_counts.values()) <= {0, 1}
    assert all(
        quotas[a] % 1 >= quotas[b] % 1
        for a in class_counts
        for b in class_counts
        if extra_counts[a] > extra_counts[b]
    )


def _standardize(values: list[float], rows: list[dict]) -> list[float]:
    train_values = [
        value
        for value, row in zip(values, rows, strict=True)
        if row["split"] == "train"
    ]
    mean, scale = (
        (statistics.mean(train_values), statistics.pstdev(train_values) or 1)
        if train_values
        else (0, 1)
    )
    return [(value - mean) / scale for value in values]


def test_split_is_unchanged_with_too_many_classes_to_broadcast(spark, odd, request):
    baseline = to_sorted_tuples(preparation.stratified_split(spark, odd))
    request.getfixturevalue("large_lookups")
    assert_same_rows(preparation.stratified_split(spark, odd), baseline)


@pytest.mark.parametrize(
    "job",
    [
        preparation.stratified_split,
        preparation.stratified_folds,
        preparation.sample_grains,
    ],
)
def test_row_assignment_depends_on_seed_but_not_file_layout(
    spark, job, sample, tmp_path
):
    grains = read_input(sample, "grains").sort_by("area")
    for start in range(0, grains.num_rows, 100):
        append_input_file(tmp_path, "grains", grains.slice(start, 100))
    baseline = to_sorted_tuples(job(spark, sample))
    assert to_sorted_tuples(job(spark, tmp_path)) == baseline
    assert to_sorted_tuples(job(spark, sample, seed=1)) != baseline


def test_rerun_overwrites_prepared_tables(spark, sample, tmp_path):
    def preprocess_and_load() -> list[tuple]:
        preparation.preprocess_grains(spark, sample, tmp_path)
        return to_sorted_tuples(Dataset.load(spark, str(tmp_path)).rows)

    assert_same_rows(
        spark.createDataFrame(preprocess_and_load()), preprocess_and_load()
    )


def test_keyless_table_is_cleaned_split_and_scaled(spark, any_data):
    columns = ["l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_returnflag"]
    line_items = to_sorted_tuples(read_input(any_data, "lineitem").select(columns))
    valid_items = {
        item
        for item in line_items
        if None not in item and all(map(math.isfinite, item[:4]))
    }
    rows = to_records(preparation.preprocess_keyless_table(spark, any_data))

    assert sorted(tuple(row[column] for column in columns) for row in rows) == sorted(
        valid_items
    )
    _assert_exact_quotas(rows, "l_returnflag")
    for i, column in enumerate(columns[:4]):
        expected = _standardize([row[column] for row in rows], rows)
        assert [row["scaled"][i] for row in rows] == pytest.approx(expected, abs=1e-9)


def test_scaler_round_trips_through_json(spark, odd, tmp_path):
    scaler_df = preparation.fit_scaler(spark, odd, tmp_path)
    assert to_sorted_tuples(
        Scaler.load(spark, f"{tmp_path}/scaler.json").as_table(spark)
    ) == to_sorted_tuples(scaler_df)


def test_assembled_table_round_trips_through_csv(spark, odd, tmp_path):
    assembled = to_sorted_tuples(preparation.assemble_raw_table(spark, odd, tmp_path))
    assert_same_rows(read_csv(spark, f"{tmp_path}/raw", ASSEMBLED_SCHEMA), assembled)
    classes = {row[-1] for row in assembled} - {None}
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "raw_rows": len(assembled),
        "classes": len(classes),
    }


def test_malformed_lines_are_quarantined(spark, tmp_path):
    lines = [
        ",".join(GRAINS.features),
        "1,2,3,4,5,6,NA",
        "1,2,3",
        "",
        "1,2,3,4,5,6,seven",
    ]
    append_input_file(
        tmp_path,
        "delivery_lines",
        [(9, "features", line_no, line) for line_no, line in enumerate(lines, start=1)]
        * 2,
    )
    preparation.validate_csv_files(spark, tmp_path, tmp_path / "out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert to_sorted_tuples(quarantine_df) == [
        (9, 3, "ragged_row", lines[2]),
        (9, 5, "bad_cells", lines[4]),
    ]


def test_schema_is_inferred_for_custom_csv(spark, tmp_path):
    lines = [
        "tag,Width (mm),value,label",
        *[f"t{i},{i % 7},{i * i},{'ab'[i % 2]}" for i in range(20)],
        "t20,,1,a",
    ]
    (csv_path := tmp_path / "own.csv").write_text("\n".join(lines))

    rows = to_records(preparation.preprocess_files(spark, str(csv_path), keys=["tag"]))
    assert (
        list(rows[0]) == ["tag", "split", "Width (mm)", "value", "label", "label_code"]
        and len(rows) == 20
    )
    _assert_exact_quotas(rows, "label")
    profile_df = exploration.explore_files(spark, str(csv_path), keys=["tag"]).select(
        "feature", "missing", "median"
    )
    assert to_sorted_tuples(profile_df) == [("Width (mm)", 1, 3.0), ("value", 0, 81.0)]


def test_custom_parquet_supports_single_integer_feature_and_numeric_label(
    spark, tmp_path
):
    spark.range(10).selectExpr("id AS size", "id % 2 AS kind").write.parquet(
        path := f"{tmp_path}/own"
    )
    profile_df = exploration.explore_files(spark, path, parquet=True)
    assert to_sorted_tuples(
        profile_df.select("feature", "median", "closest_feature")
    ) == [("size", 4.5, None)]
    _assert_exact_quotas(
        to_records(preparation.preprocess_files(spark, path, parquet=True)), "kind"
    )


def test_invalid_input_raises_descriptive_errors(spark, sample, tmp_path):
    with pytest.raises(MissingInputError, match="table 'grains' not found"):
        preparation.preprocess_grains(spark, tmp_path)
    with pytest.raises(ConfigurationError, match="test share"):
        preparation.stratified_split(spark, sample, test_share=1)
    for header in ("width,split,kind", "width,sepal.length,kind", "width,length,value"):
        (csv_path := tmp_path / "own.csv").write_text(f"{header}\n1,2,a")
        with pytest.raises(UnusableDataError, match="rename"):
            preparation.preprocess_files(spark, str(csv_path))
