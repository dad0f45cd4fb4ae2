"""Command-line entry point. Run ``python -m droveway`` or pass this file to ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from droveway.plans.run import STAGES, PipelineRun, select_stages
from droveway.session import get_session
from droveway.sources.registry import Registry
from droveway.vocabulary import SOURCES


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    stages_help = ", ".join(f"{number} {name}" for number, name in STAGES.items())
    parser = argparse.ArgumentParser(
        prog="droveway",
        description=f"Load livestock transport permits into the registry. Stages: {stages_help}.",
    )
    parser.add_argument(
        "--source",
        required=True,
        choices=SOURCES,
        help="the system that issued the permits",
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder of permit files, with directories under info/",
    )
    parser.add_argument(
        "--workspace", required=True, help="folder for each stage's tables and reports"
    )
    parser.add_argument(
        "--registry", required=True, help="folder of the registry's base tables"
    )
    parser.add_argument(
        "--changes", help="folder of the registry's changes (default: REGISTRY/changes)"
    )
    parser.add_argument(
        "--feeds", help="folder of feeds to use in place of the tables of stage 3"
    )
    parser.add_argument(
        "--encoding",
        default="UTF-8",
        choices=["UTF-8", "ISO-8859-1"],
        help="of permit files",
    )
    parser.add_argument(
        "--account",
        action="store_true",
        help="after stage 5, save what became of every permit",
    )
    stage_group = parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--stages", type=int, nargs="+", metavar="N", help="run only these stages"
    )
    stage_group.add_argument(
        "--from-stage",
        type=int,
        choices=STAGES,
        help="run this stage and all later ones",
    )
    args = parser.parse_args(argv)
    if args.account and args.feeds:
        parser.error(
            "--account follows permit files through the stages and cannot be used with --feeds"
        )
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("droveway").setLevel(logging.INFO)
    spark = get_session()
    run = PipelineRun(
        spark,
        source=args.source,
        input_dir=args.input,
        workspace=args.workspace,
        registry=Registry(
            spark, args.registry, args.changes or f"{args.registry}/changes"
        ),
        encoding=args.encoding,
        feeds_dir=args.feeds,
    )
    stages = select_stages(args.stages, args.from_stage)
    if 5 in stages:
        run.registry.ensure_indexes()
    result = run.execute(stages)
    if result:
        result.movements.outcomes.groupBy("outcome").count().orderBy("outcome").show(
            truncate=False
        )
        if args.account:
            run.account_for_permits(result).groupBy("stage", "fate").count().orderBy(
                "stage", "fate"
            ).show(99, False)


if __name__ == "__main__":
    main()
