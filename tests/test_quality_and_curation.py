"""Quality control (stage 2) and curation (stage 3) on small sets of permits."""

from itertools import product

import pytest

from droveway import schemas
from droveway.operators import quality
from droveway.operators.standardize import standardize
from droveway.plans import prepare
from droveway.sources.store import Store
from droveway.vocabulary import (
    COUNT_COLUMNS,
    SITE_CODE_COLUMNS,
    SOURCE_PROFILES,
    UNKNOWN_ADM3,
)
from tests.examples import CALVES, with_row_ids, make_permit
from tests.model.files import is_traceable
from tests.support import assert_rows, collect_column, table


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def permits(spark, *rows):
    return table(spark, schemas.PERMITS, with_row_ids(*rows))


def curate(spark, store, *rows):
    return prepare.curate(
        quality.kept_permits(quality.add_verdict(standardize(permits(spark, *rows)))),
        store,
    )


def test_required_id_rules_for_every_combination_of_types_and_ids(spark):
    site_types = ["predio", "FERIA GANADERA", "PUERTO"]
    rows = [
        make_permit(
            origin_type=origin, dest_type=dest, **dict(zip(SITE_CODE_COLUMNS, codes))
        )
        for origin, dest, *codes in product(
            site_types, site_types, *[["RP-1", None]] * 4
        )
    ]
    verdicts = collect_column(
        quality.add_verdict(permits(spark, *rows, make_permit(dest_type=" nan"))),
        "verdict",
    )
    assert verdicts == [
        "kept" if is_traceable(row) else "missing_id" for row in rows
    ] + ["missing_type"]


def test_source_profile_maps_type_columns(spark, store):
    renamed_df = permits(spark, make_permit()).withColumnsRenamed(
        {"origin_type": "origen", "dest_type": "destino"}
    )
    valid_df = prepare.control_quality(renamed_df, store, SOURCE_PROFILES["otro"])[
        "permits"
    ]
    assert_rows(
        valid_df.select("origin_type", "dest_type", CALVES),
        [("FARM", "COLLECTION_CENTER", "5")],
    )


def test_each_permit_is_read_once(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = permits(
        spark,
        make_permit(),
        make_permit(dest_type=None),
        make_permit(origin_sit=None, origin_producer=None),
    )
    outputs = prepare.control_quality(df.mapInArrow(count_rows, df.schema), store)
    assert collect_column(outputs["judged"], "verdict") == list(quality.VERDICTS)
    assert_rows(outputs["files"].select(*quality.VERDICTS), [(1, 1, 1)])
    assert (
        outputs["permits"].count(),
        outputs["dropped"].count(),
        rows_read.value,
    ) == (1, 2, 3)


def test_valid_and_rejected_permits_are_read_from_separate_files_of_latest_run_per_year(
    spark, store
):
    def run_quality_control(*rows):
        permit_rows = (
            make_permit(
                source_file=f"g_{year}.txt", permit_id=permit_id, dest_type=dest_type
            )
            for year, permit_id, dest_type in rows
        )
        prepare.control_quality(permits(spark, *permit_rows), store)

    run_quality_control(
        (2023, "a", "predio"),
        (2023, "b", None),
        (2024, "c", "predio"),
        (2024, "d", None),
    )
    run_quality_control((2024, "e", "predio"))
    valid_df = prepare.read_valid_permits(store)
    rejected_df = prepare.read_rejected_permits(store)
    assert_rows(
        valid_df.select("file_year", "permit_id"), [("2023", "a"), ("2024", "e")]
    )
    assert_rows(rejected_df.select("permit_id", "verdict"), [("b", "missing_type")])
    assert not set(valid_df.inputFiles()) & set(rejected_df.inputFiles())


def test_missing_columns_reject_rows_without_failing_the_stage(spark, store, caplog):
    df = permits(spark, make_permit())
    assert prepare.control_quality(df.drop("dest_type"), store)["permits"].isEmpty()
    assert "dest_type" in caplog.text
    assert (
        prepare.control_quality(df.drop(*SITE_CODE_COLUMNS), store)["report"]
        .first()
        .percent_removed
        == 100.0
    )
    assert prepare.curate(standardize(df).drop("species"), store)["movements"].isEmpty()


def test_percent_removed_rounds_half_up(spark):
    rows = [make_permit(origin_sit=None, origin_producer=None)] * 23 + [
        make_permit()
    ] * 3977
    counts = quality.verdict_counts(quality.add_verdict(permits(spark, *rows)))
    assert quality.build_quality_report(counts).first().percent_removed == 0.58


def test_deduplicates_and_quarantines_conflicts_within_each_file(spark, store):
    outputs = curate(
        spark,
        store,
        make_permit(),
        make_permit(
            permit_id=" g1", origin_sit="1.0E2", species="BOVINA", move_day="1"
        ),
        make_permit(species="equina"),
        make_permit(permit_id="G2"),
        make_permit(permit_id="G2", dest_adm2="9"),
        make_permit(permit_id="G2", dest_adm2="09"),
        make_permit(permit_id="G2", source_file="other_2024.txt"),
        make_permit(permit_id=None, origin_adm3="SIN VEREDA"),
        make_permit(permit_id="nan", **{CALVES: "6|\xa0", COUNT_COLUMNS[-1]: "1"}),
    )
    assert_rows(
        outputs["movements"].select(
            "row_id", "permit_id", "origin_adm3", CALVES, COUNT_COLUMNS[-1]
        ),
        [
            (1, "g1", 10101, "5", None),
            (7, "g2", 10101, "5", None),
            (8, None, UNKNOWN_ADM3, "5", None),
        ]
        + [(9, None, 10101, "6| ", "1")],
    )
    assert_rows(
        outputs["conflicts"].select("row_id", "versions", "copies"),
        [(4, 2, 1), (5, 2, 2)],
    )
    assert_rows(
        outputs["report"].drop("file_year"),
        [
            ("feed_2024.csv", 8, 1, 2, 2, 1, 3, 1, 3),
            ("other_2024.txt", 1, 0, 0, 0, 0, 1, 1, 1),
        ],
    )


def test_farm_mentions_are_deduplicated_preferring_origins(spark, store):
    outputs = curate(
        spark,
        store,
        make_permit(permit_id="1", origin_sit="1", dest_type="PREDIO", dest_sit="2"),
        make_permit(permit_id="2", origin_sit="2"),
        make_permit(permit_id="3", origin_sit=None, origin_producer="2"),
        make_permit(permit_id="4", origin_sit=None, origin_producer="2"),
        make_permit(
            permit_id="5",
            origin_sit="A",
            origin_producer=None,
            dest_type="PREDIO",
            dest_producer="B",
        ),
    )
    expected = [(1, "origin"), (2, "origin"), (3, "origin"), (5, "origin"), (5, "dest")]
    assert_rows(outputs["farm_mentions"].select("row_id", "side"), expected)
