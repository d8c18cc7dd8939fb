"""Command line for the two batch programs.

    python -m remarksift.cli extract <term file> <comments file or folder> <output folder>
    python -m remarksift.cli train <root folder> [least_squares|naive_bayes|linear_svm] [gd|ml]

``extract`` writes ``<output>/features`` (one ``label TAB bits`` line per comment)
and ``<output>/quarantine``; ``train`` reads ``<root>/features``, splits it
60/40 with seed 11, trains the model and writes ``<root>/results_<model>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from remarksift.plans.comment_files import extract_features_files
from remarksift.plans.feature_file import train_and_score_file

USAGE = __doc__


def main(argv: list[str]) -> int:
    if len(argv) >= 4 and argv[0] == "extract":
        spark = SparkSession.builder.appName("remarksift-extract").getOrCreate()
        n = extract_features_files(spark, argv[1], argv[2], argv[3]).count()
        print(f"{n} feature lines written to {argv[3]}")
        return 0
    if len(argv) in (2, 3, 4) and argv[0] == "train":
        spark = SparkSession.builder.appName("remarksift-train").getOrCreate()
        model = argv[2] if len(argv) >= 3 else "least_squares"
        solver = argv[3] if len(argv) == 4 else "gd"
        n = train_and_score_file(spark, argv[1], model, solver).count()
        print(f"{n} held-out predictions written under {argv[1]}")
        return 0
    print(USAGE, file=sys.stderr)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
