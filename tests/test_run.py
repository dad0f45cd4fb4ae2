"""End-to-end pipeline runs, from a folder of synthetic text files into an initially empty registry."""

import pytest

from droveway import schemas
from droveway.__main__ import main, parse_arguments
from droveway.plans import prepare, reconcile
from droveway.plans.run import PipelineRun, select_stages
from droveway.schemas import LONG
from droveway.sources.registry import Registry, create_registry
from droveway.sources.store import Store
from tests.examples import (
    DEFAULT_TABLES,
    with_row_ids,
    make_permit,
    make_permit_file,
    write_files,
)
from tests.support import assert_rows, collect_column, table

DELIVERY_FILES = {
    "guias 2023.txt": make_permit_file(
        [
            make_permit(move_year="2023"),
            make_permit(permit_id="G2", dest_producer="404"),
        ]
    ),
    "guias_2024.txt": make_permit_file(
        [make_permit(permit_id="G3", origin_sit="200", origin_producer="2000")] * 2
    ),
    "broken_2024.txt": b"\xff\xfe",
    "info/COLLECTION_CENTER.txt": "ID_CC|NOMBRE|LATITUD|LONGITUD\n7|Acopio Peñón|4,5|-75\n".encode(
        "latin-1"
    ),
}


@pytest.fixture
def registry(spark, tmp_path) -> Registry:
    base_dir = str(tmp_path / "registry")
    create_registry(
        base_dir,
        *(
            table(spark, schemas.TABLES[name], DEFAULT_TABLES[name])
            for name in ("admin_units", "boundaries")
        ),
    )
    return Registry(spark, base_dir, f"{base_dir}/changes")


def test_cli_run_then_corrected_year_and_resumed_run(spark, tmp_path, registry):
    delivery = write_files(tmp_path / "first", DELIVERY_FILES)
    workspace = str(tmp_path / "work")
    main(
        [
            "--source",
            "SIGMA",
            "--input",
            delivery,
            "--workspace",
            workspace,
            "--registry",
            registry.base.path,
        ]
    )
    assert_rows(
        registry.farms.selectExpr("farm_id", "ext_ids.code"),
        [(1, ["1000", "100"]), (2, ["2000", "200"])],
    )
    assert_rows(
        registry.enterprises.select("enterprise_id", "site_name", "lat"),
        [(3, "Acopio Peñón", 4.5)],
    )
    key_columns = ["movement_id", "permit_id", "origin_farm_id", "dest_enterprise_id"]
    assert_rows(
        registry.movements.select(*key_columns), [(1, "g1", 1, 3), (2, "g3", 2, 3)]
    )

    corrected_delivery = write_files(
        tmp_path / "second",
        {"guias_2024_v2.txt": make_permit_file([make_permit(permit_id="G4")])},
    )
    settings = {"source": "SIGMA", "workspace": workspace, "registry": registry}
    partial_run = PipelineRun(spark, input_dir=corrected_delivery, **settings)
    partial_run.execute([1, 2, 3])
    assert collect_column(partial_run.feeds().movements, "permit_id") == ["g4"]

    upstream_files = sorted((tmp_path / "work").glob("[123]_*/**/*"))
    result = PipelineRun(spark, input_dir=delivery, **settings).execute(from_stage=4)
    assert collect_column(result.movements.outcomes, "outcome") == [
        "existing",
        "dest_enterprise_not_found",
        "inserted",
    ]
    assert_rows(
        registry.movements.select(*key_columns),
        [(1, "g1", 1, 3), (2, "g3", 2, 3), (3, "g4", 1, 3)],
    )
    assert (
        registry.farms.count(),
        registry.enterprises.count(),
        registry.data_sources.count(),
    ) == (2, 1, 1)
    assert sorted((tmp_path / "work").glob("[123]_*/**/*")) == upstream_files


def test_corrected_delivery_without_valid_permits_empties_its_year(
    spark, tmp_path, registry
):
    settings = {
        "source": "SIGMA",
        "workspace": str(tmp_path / "work"),
        "registry": registry,
    }
    for name, row in (
        ("first", make_permit(permit_id="OLD")),
        ("corrected", make_permit(permit_id="NEW", dest_type=None)),
    ):
        delivery = write_files(tmp_path / name, {"g_2024.txt": make_permit_file([row])})
        PipelineRun(spark, input_dir=delivery, **settings).execute([1, 2, 3])
    resumed_run = PipelineRun(spark, input_dir=delivery, **settings)
    assert all(feed.isEmpty() for feed in resumed_run.feeds())

    def read_stage_output(stage: int, name: str, **columns):
        return resumed_run.stores[stage].by_year(
            name, schemas.schema(["source_file"], **columns)
        )

    rejected_df = prepare.read_rejected_permits(resumed_run.stores[2]).select(
        "source_file", "permit_id", "verdict"
    )
    assert_rows(rejected_df, [("g_2024.txt", "new", "missing_type")])
    assert prepare.read_valid_permits(resumed_run.stores[2]).isEmpty()
    assert_rows(
        read_stage_output(2, "files", kept=LONG, missing_type=LONG),
        [("g_2024.txt", 0, 1)],
    )
    assert_rows(
        read_stage_output(3, "report", valid_permits=LONG, movements=LONG),
        [("g_2024.txt", 0, 0)],
    )


def test_reconciled_enterprises_are_partitioned_by_type_and_reported(
    spark, tmp_path, registry
):
    lookup_files = {"info/CATTLE_FAIR.txt": "ID_FERIA|NOMBRE\n8|Feria\n9|Lost\n"}
    gazetteer = reconcile.Gazetteer(
        spark, write_files(tmp_path / "in", DELIVERY_FILES | lookup_files), registry
    )
    enterprises = [
        ("COLLECTION_CENTER", "7", "101"),
        ("CATTLE_FAIR", "8", "101"),
        ("CATTLE_FAIR", "9"),
        ("ENTERPRISE", "1"),
    ]
    mentions = with_row_ids(
        *(dict(zip(("site_type", "unit_id", "adm2"), row)) for row in enterprises)
    )
    store = Store(spark, str(tmp_path / "out"))
    store.save(
        reconcile.enterprise_outputs(
            table(spark, schemas.ENTERPRISE_FEED, mentions), gazetteer
        )
    )

    partitions = tmp_path.glob("out/000001/enterprises_by_type/_site_type=*")
    actual = {
        path.name.split("=")[1]: spark.read.parquet(str(path))
        .select("site_name")
        .collect()
        for path in partitions
    }
    assert actual == {
        "COLLECTION_CENTER": [("Acopio Peñón",)],
        "CATTLE_FAIR": [("Feria",)],
    }
    report_schema = schemas.schema(
        ["site_type"], directory=LONG, centroid=LONG, unnamed=LONG, unlocated=LONG
    )
    expected = [
        ("COLLECTION_CENTER", 1, 0, 0, 0),
        ("CATTLE_FAIR", 0, 1, 0, 1),
        ("ENTERPRISE", 0, 0, 1, 0),
    ]
    assert_rows(store.latest("enterprise_report", report_schema), expected)


def test_failing_stage_stops_the_run(spark, tmp_path, registry):
    delivery = write_files(
        tmp_path / "in", DELIVERY_FILES | {"info/CATTLE_FAIR.txt": "NO_KEY\n1\n"}
    )
    run = PipelineRun(
        spark,
        source="SINIGAN",
        input_dir=delivery,
        workspace=str(tmp_path / "work"),
        registry=registry,
    )
    with pytest.raises(ValueError, match="no key column"):
        run.execute()
    assert [store.has_saved() for store in run.stores.values()] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert not registry.changes.has_saved()


@pytest.mark.parametrize(
    "bad",
    [{"source": "OTHER"}, {"source": None}, {"input_dir": ""}, {"workspace": None}],
)
def test_run_rejects_missing_or_invalid_settings(spark, bad):
    with pytest.raises(ValueError):
        PipelineRun(
            spark,
            **{
                "source": "SIGMA",
                "input_dir": "in",
                "workspace": "work",
                "registry": None,
            }
            | bad,
        )


def test_stage_selection():
    assert select_stages() == [1, 2, 3, 4, 5]
    assert select_stages([5, 4, 4, 9, 0]) == select_stages(from_stage=4) == [4, 5]
    for invalid_kwargs in (
        {"stages": [1], "from_stage": 2},
        {"stages": [0, 6]},
        {"stages": []},
        {"from_stage": 0},
    ):
        with pytest.raises(ValueError):
            select_stages(**invalid_kwargs)


@pytest.mark.parametrize(
    "more", ["", "--source OTHER", "--source SIGMA --stages 1 --from-stage 2"]
)
def test_cli_rejects_invalid_arguments(more):
    with pytest.raises(SystemExit):
        parse_arguments(
            [
                "--input",
                "in",
                "--workspace",
                "work",
                "--registry",
                "registry",
                *more.split(),
            ]
        )
