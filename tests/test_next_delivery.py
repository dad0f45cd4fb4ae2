"""Incremental deliveries into an existing workspace. The small input files here are synthetic."""

from copy import deepcopy

from droveway import schemas
from droveway.frames.digest import file_digests
from droveway.plans.load import Loader
from droveway.plans.run import PipelineRun
from droveway.queries import runs
from tests import examples
from tests.examples import make_permit, make_permit_file, write_files
from tests.model import data
from tests.model import feeds as feed_model
from tests.support import assert_rows, collect_column, dicts, table

HEADER = "EXT_ID,DATE,TIPO_ORIGEN,TIPO_DESTINO,ESPECIE,SIT_CODE_ORIGEN,PRODUCTIONUNIT_ID_DESTINO,VACAS"


def make_csv_delivery(new_farm_code: str, origin_farm_code: str) -> dict[str, str]:
    movement = f"M{origin_farm_code},1/6/2024,FARM,COLLECTION_CENTER,bovinos,{origin_farm_code},7,5"
    return {
        "farms/new_farms_to_create.csv": f"SIT_CODE,GEOFARMER_ID,ADM3\n{new_farm_code},geo{new_farm_code},010101\n",
        "movement/movement_data_base.csv": f"{HEADER}\n{movement}\n",
    }


def make_run(spark, tmp_path, registry, **settings) -> PipelineRun:
    folders = {"input_dir": str(tmp_path / "in"), "workspace": str(tmp_path / "work")}
    return PipelineRun(spark, source="SIGMA", registry=registry, **folders, **settings)


def test_digest_depends_on_contents_but_not_order_or_partitioning(spark):
    rows = [("a", None), ("b", "c"), ("b", "c")]
    files = {"same": rows, "reversed": rows[::-1], "once": rows[:2], "none": rows[:1]}
    files["moved"] = [(None, "a"), *rows[1:]]
    df = spark.createDataFrame(
        [(name, *row) for name in files for row in files[name]],
        ["source_file", "x", "y"],
    )
    digests = dict(file_digests(df).collect())
    assert digests["same"] == digests["reversed"] and len(set(digests.values())) == 4
    assert (
        dict(file_digests(df.select("y", "source_file", "x").repartition(5)).collect())
        == digests
    )


def test_stage_5_uses_reconciled_sites_only_if_input_is_unchanged(spark, tmp_path):
    registry = examples.registry(spark, tmp_path)
    folder = write_files(tmp_path / "in", make_csv_delivery("S1", "S1"))
    first_run = make_run(spark, tmp_path, registry, feeds_dir=folder)
    first_run.execute([4])
    make_run(spark, tmp_path, registry, feeds_dir=folder).execute([5])
    write_files(tmp_path / "in", make_csv_delivery("S2", "S2"))
    assert collect_column(first_run.execute([5]).movements.outcomes, "outcome") == [
        "inserted"
    ]
    # Reconciliation drops GEOFARMER_ID, so its presence shows that a farm was loaded directly from the CSV.
    assert_rows(
        registry.farms.filter("farm_id > 1").select("ext_ids.code"),
        [[["S1"]], [["geoS2", "S2"]]],
    )


def test_stage_5_skips_stale_sites_after_a_file_is_corrected(spark, tmp_path, caplog):
    registry = examples.registry(spark, tmp_path)
    for sit, stages in (("555", [1, 2, 3, 4]), ("100", [1, 2, 3])):
        write_files(
            tmp_path / "in",
            {
                "g_2024.txt": make_permit_file(
                    [make_permit(origin_sit=sit, origin_producer=None)]
                )
            },
        )
        make_run(spark, tmp_path, registry).execute(stages)
    run = make_run(spark, tmp_path, registry)
    assert collect_column(run.execute([5]).movements.outcomes, "outcome") == [
        "inserted"
    ]
    assert (
        registry.farms.count() == 1
        and "Stage 4 has not worked on this delivery" in caplog.text
    )
    digests = [store.latest("delivery").first().digest for store in run.stores.values()]
    assert digests[0] == digests[1] == digests[2] == digests[4] != digests[3]


def test_rejected_csv_row_is_inserted_on_retry(spark, tmp_path):
    registry = examples.registry(spark, tmp_path)
    folder = write_files(tmp_path / "in", make_csv_delivery("S1", "late"))
    run = make_run(spark, tmp_path, registry, feeds_dir=folder)
    loader = Loader(registry, run.stores[5])
    assert loader.rejected_movements().isEmpty()
    assert collect_column(run.execute([5]).movements.outcomes, "outcome") == [
        "origin_farm_not_found"
    ]
    loader.save_sites(
        table(
            spark,
            schemas.FARM_FEED,
            examples.with_row_ids({"sit_code": "late", "adm3": "10101"}),
        )
    )
    assert collect_column(
        loader.save_movements(loader.rejected_movements()).outcomes, "outcome"
    ) == ["inserted"]
    assert dicts(registry.movements.select("herd")) == [
        {"herd": [{"label": "VACAS", "amount": 5}]}
    ]


def test_second_delivery_changes_match_reference_model(spark, data_dir):
    registry = data.registry(data_dir)
    next_feeds = feed_model.read(data.rows(data_dir, "feed_lines"))[1]
    initial_feeds = (
        data.rows(data_dir, f"{entity}_feed")
        for entity in ("farm", "enterprise", "movement")
    )
    registry.reconcile_and_load(
        *initial_feeds, data.directory(data_dir), data.centroids(data_dir)
    )
    snapshot = {
        site["id"]: deepcopy(site) for site in registry.farms + registry.enterprises
    }
    registry.upsert_farms(next_feeds["farm"])
    registry.upsert_enterprises(next_feeds["enterprise"])
    outcomes = registry.load_movements(next_feeds["movement"])

    expected = [
        ("movement", row["row_id"], "added", None)
        for row in outcomes
        if row["outcome"] == "inserted"
    ]
    tracked_fields = (
        "held",
        "adm3_id",
        "site_type",
        "site_name",
        "adm2_id",
        "lat",
        "lon",
    )
    for entity, sites in (
        ("farm", registry.farms),
        ("enterprise", registry.enterprises),
    ):
        for site in sites:
            if site["id"] not in snapshot:
                expected.append((entity, site["ref_id"], "added", None))
            elif changed_fields := [
                name
                for name in tracked_fields
                if site.get(name) != snapshot[site["id"]].get(name)
            ]:
                ref = f"{'row#' * site['is_new']}{site['ref_id']}"
                expected.append(
                    (
                        entity,
                        ref,
                        "updated",
                        ",".join(changed_fields).replace("held", "identifiers"),
                    )
                )
    assert_rows(runs.load_next_delivery(spark, data_dir), expected)
