"""Tests for data cleaning, feature views, view publishing and the version registry."""

import pytest

from paxlens.functions import rowwise
from paxlens.operators import views
from paxlens.plans import features
from paxlens.schema import TARGET
from paxlens.sources import snapshots
from paxlens.sources.tables import read_raw
from paxlens.versions import VERSIONS, FeatureSet, parse_version
from tests.made_up import raw_frame, make_respondent
from tests.support import collect_rows


def test_arrival_delay_falls_back_and_rounds_half_away_from_zero(spark):
    cases = [
        (2.5, 1, 3),
        (-2.5, 1, -3),
        (0.49999999999999994, 1, 0),
        (-3.7, 1, -4),
        (2.0**62, 1, 2**62),
        (None, 2**62 + 1, 2**62 + 1),
        (None, None, None),
    ]
    rows = [
        make_respondent(
            id, arrival_delay_in_minutes=arrival, departure_delay_in_minutes=departure
        )
        for id, (arrival, departure, _) in enumerate(cases)
    ]
    cleaned_df = views.clean(raw_frame(spark, rows)).orderBy("id")
    assert collect_rows(cleaned_df.select("arrival_delay")) == [
        (delay,) for _, _, delay in cases
    ]


def test_flag_matches_text_with_quotes_exactly(spark):
    df = spark.createDataFrame([("it's \\n",), ("it's \n",), (None,)], "text string")
    assert collect_rows(df.selectExpr(rowwise.flag("text", "it's \\n"))) == [
        (1,),
        (0,),
        (0,),
    ]


def test_row_statistics_do_not_overflow_on_large_ratings(spark):
    df = spark.createDataFrame([(2**63 - 1, 2**63 - 1, None)], "a long, b long, c long")
    stats_df = df.selectExpr(rowwise.row_mean("abc"), rowwise.row_median("abc"))
    assert collect_rows(stats_df) == [(2.0**63, 2.0**63)]


@pytest.mark.parametrize("view", views.FEATURE_VIEWS)
@pytest.mark.parametrize("column", ["gender", "wifi_service"])
def test_feature_view_requires_both_dropped_and_selected_columns(spark, view, column):
    cleaned_df = views.clean(raw_frame(spark, [make_respondent(1)]))
    with pytest.raises(ValueError, match=column):
        views.feature_view(cleaned_df.drop(column), view)


def test_read_raw_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_raw"):
        read_raw(spark, str(tmp_path), "train")
    raw_frame(spark, [make_respondent(1)]).drop("age").write.parquet(
        f"{tmp_path}/train_raw.parquet"
    )
    with pytest.raises(ValueError, match="age"):
        read_raw(spark, str(tmp_path), "train")


def test_database_views_persist_across_sessions_and_can_be_rebuilt(spark, awkward_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS published")
    for _ in range(2):
        features.build_views(spark, awkward_dir, database="published")
    new_session = spark.newSession()
    names = ["cleaned", *(f"features_v{view}" for view in views.FEATURE_VIEWS)]
    assert [len(new_session.table(f"published.test_{n}").columns) for n in names] == [
        24,
        22,
        16,
        9,
        8,
    ]
    assert new_session.table("published.train_features_v4").count() == 300


def test_duplicate_view_names_are_rejected_before_creating_any_view(spark):
    raw_frame(spark, [make_respondent(1)]).createOrReplaceTempView("pilot_raw")
    with pytest.raises(ValueError, match="same name"):
        views.publish_views(
            spark, {"pilot": "pilot_raw"}, feature_view_name="{split}_features"
        )
    assert not spark.catalog.tableExists("pilot_cleaned")
    view_names = views.publish_views(
        spark, {"pilot": "pilot_raw"}, None, [4], "{split}_features"
    )
    assert view_names == ["pilot_cleaned", "pilot_features"]


def test_only_registered_columns_are_cast_and_validated(spark):
    df = spark.createDataFrame(
        [(30, 1, None, None), (None, None, 1.5, "Eco")],
        "wifi_service int, age int, weight float, class string",
    )
    typed_df = views.enforce_types(df)
    assert [dtype for _, dtype in typed_df.dtypes[:-1]] == [
        "bigint",
        "bigint",
        "float",
        "string",
    ]
    valid_row, invalid_row = collect_rows(typed_df)
    assert valid_row == (30, 1, None, None, [])
    assert invalid_row == (None, None, 1.5, "Eco", ["age", "wifi_service"])


def test_typed_view_writes_accepted_and_quarantined_rows(spark, awkward_dir, tmp_path):
    version = VERSIONS["v3.0"]
    features.load_typed_view(spark, awkward_dir, str(tmp_path), version)
    accepted_df = snapshots.read(spark, f"{tmp_path}/train_features_v4")
    quarantined_df = snapshots.read(spark, f"{tmp_path}/train_features_v4_quarantine")
    assert accepted_df.filter(
        "wifi_service IS NULL OR online_boarding IS NULL"
    ).isEmpty()
    assert 0 < quarantined_df.count() == 300 - accepted_df.count()


def test_strict_typed_view_fails_before_writing_output(spark, awkward_dir, tmp_path):
    with pytest.raises(
        ValueError, match="train_features_v1: id .* has no .*gate_location"
    ):
        features.load_typed_view(spark, awkward_dir, str(tmp_path), strict=True)
    assert not any(tmp_path.iterdir())


def test_each_version_uses_exactly_the_columns_of_its_view():
    assert [len(version.features.columns) for version in VERSIONS.values()] == [
        21,
        21,
        15,
        8,
        7,
    ]
    for version in VERSIONS.values():
        assert {*version.features.columns, TARGET} == set(
            views.FEATURE_VIEWS[version.view]
        )


def test_parse_version_normalizes_input_and_lists_valid_versions_on_error():
    assert {parse_version(text).name for text in ("2.1", "v2.1", "2_1", "V2_1")} == {
        "v2.1"
    }
    with pytest.raises(ValueError, match="v1.0, v1.1, v2.0, v2.1, v3.0"):
        parse_version("4.0")


@pytest.mark.parametrize("groups", [((), (), ()), (("age",), (), ("age",))])
def test_empty_or_overlapping_feature_sets_are_rejected(groups):
    with pytest.raises(ValueError):
        FeatureSet(*groups)


def test_publish_routed_uses_concurrent_writers_to_avoid_sorting(
    spark, tmp_path, monkeypatch
):
    df = spark.range(6).selectExpr("id", "if(id % 2 = 0, 'even', 'odd') AS kind")
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = type(df.write).parquet
    writer_limits = []

    def record_limit_and_write(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(type(df.write), "parquet", record_limit_and_write)
    columns_by_table = {"even": ["id"], "odd": ["id"]}
    published_tables = snapshots.publish_routed(
        df, df.kind, columns_by_table, str(tmp_path)
    )
    # Spark falls back to sorting a task's remaining rows as soon as the writer limit is reached.
    assert (
        min(writer_limits) > len(columns_by_table) and spark.conf.get(conf_key) == "0"
    )
    assert sorted(collect_rows(published_tables["odd"])) == [(1,), (3,), (5,)]
