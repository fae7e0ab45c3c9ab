"""Command line: list the ready-made jobs or run one and store its result.

    python -m streamtables list
    python -m streamtables run <job> --data <tables folder> --out <output folder>
        [--master local[*]] [--checkpoint-dir <shared folder>] [--format parquet]
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import streamtables.plans as plans_pkg


def jobs() -> dict[str, object]:
    """Every public ``(spark, data_dir)`` function of ``streamtables.plans``."""
    found = {}
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"streamtables.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streamtables")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None,
                     help="shared folder for checkpoints, used only where the session names none")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return

    from streamtables.session import build_session, ensure_checkpoint_dir
    spark = build_session(master=args.master) if args.master else build_session()
    if args.checkpoint_dir:
        ensure_checkpoint_dir(spark, args.checkpoint_dir)
    table = jobs()[args.job](spark, args.data)
    table.write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
