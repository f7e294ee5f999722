"""Command line: ``python -m salescast JOB DATA_DIR [--rows N]`` runs one job and prints rows.

``python -m salescast --list`` names the jobs. Jobs that publish forecasts or store tables
write them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from salescast.plans import boosted_models, linear_models, preparation, publishing, reports, sequence_forecast
from salescast.streaming import incremental, sales_streams

MODULES = [preparation, reports, publishing, linear_models, boosted_models, sequence_forecast, sales_streams, incremental]


def jobs() -> dict:
    """Every public function of the job modules that maps (spark, data_dir) to a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith(("_", "read_")) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = str(sig.return_annotation) == "DataFrame"
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="salescast")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    from salescast.session import local_session

    spark = local_session()
    available[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
