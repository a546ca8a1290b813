"""Command-line entry points for the scheduled jobs.

    python -m welfarecast tower-features --cdr RAW --cells LOOKUP --towers LOCATIONS \\
        --start 20130101 --end 20130301 --out FOLDER
    python -m welfarecast region-features --data FOLDER --out FOLDER
    python -m welfarecast predict --data FOLDER --out FOLDER

``--data`` names a folder holding the input tables as ``<name>.parquet``. Output
folders should be on a shared file system; stages are never overwritten.
"""

from __future__ import annotations

import argparse

from welfarecast.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="welfarecast")
    parser.add_argument("--master", default=None, help="Spark master; default: the deployment's")
    sub = parser.add_subparsers(dest="job", required=True)

    t = sub.add_parser("tower-features", help="raw call legs of one period to tower features (CSV)")
    for name in ("cdr", "cells", "towers", "out"):
        t.add_argument(f"--{name}", required=True)
    t.add_argument("--start", type=int, required=True)
    t.add_argument("--end", type=int, required=True)

    m = sub.add_parser("monthly", help="tower features per calendar month of a period")
    for name in ("cdr", "cells", "towers", "out"):
        m.add_argument(f"--{name}", required=True)
    m.add_argument("--months", required=True, help="comma-separated start:end pairs, e.g. 20130101:20130201")

    for name, text in (("region-features", "region features from the raw tables"),
                       ("pca-indices", "the four principal-component indices"),
                       ("predict", "fit the final model and predict every region")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    from welfarecast.plans import cdr, indices, models

    if args.job == "tower-features":
        print(cdr.tower_features_job(spark, args.cdr, args.cells, args.towers, args.start, args.end, args.out))
    elif args.job == "monthly":
        periods = [tuple(int(x) for x in pair.split(":")) for pair in args.months.split(",")]
        print(cdr.monthly_tower_features_job(spark, args.cdr, args.cells, args.towers, periods, args.out))
    elif args.job == "region-features":
        inputs = indices.RegionInputs(spark, args.data, run_dir=args.out)
        print(inputs.region_features().count(), "regions written below", args.out)
    elif args.job == "pca-indices":
        print(indices.pca_indices_job(indices.RegionInputs(spark, args.data, run_dir=args.out)))
    else:
        print(models.FinalModel(models.RegionModels(spark, args.data, run_dir=args.out)).write())


if __name__ == "__main__":
    main()
