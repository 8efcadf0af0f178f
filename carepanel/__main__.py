"""Command-line jobs.

    spark-submit --py-files carepanel.zip carepanel/__main__.py panel --data DIR --out PATH
    python -m carepanel gp-csv --data DIR --out PATH

``panel`` builds every input indicator in one run (organisations resolved
once) and writes the quarterly care-system panel as a Parquet table.
``gp-csv`` writes attended appointment counts as one headed CSV folder per
month, skipping finished months.
"""

from __future__ import annotations

import argparse

from carepanel.plans.appointments import write_missing_months
from carepanel.plans.inputs import Inputs
from carepanel.plans.panel import build_panel, write_panel
from carepanel.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carepanel")
    parser.add_argument("job", choices=["panel", "gp-csv"])
    parser.add_argument("--data", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master, when not launched by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    inputs = Inputs(spark, args.data)
    if args.job == "panel":
        write_panel(build_panel(inputs), args.out)
    else:
        counted = write_missing_months(inputs.table("appointments"), args.out)
        print(f"counted {len(counted)} months")


if __name__ == "__main__":
    main()
