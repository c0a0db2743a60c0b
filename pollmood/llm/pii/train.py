"""Retrain the bundled PII model. This is required after changing the candidate generators or features.

Run `python -m pollmood.llm.pii.train <file>`.
"""

import argparse
from pathlib import Path

from pollmood.llm.pii.examples import generate_synthetic_examples
from pollmood.llm.pii.model import PiiModel
from pollmood.session import build_session

if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("file", type=Path, help="where to write the model as JSON")
    parser.add_argument(
        "--examples",
        help="a Parquet table of texts and their spans, instead of made-up ones",
    )
    arguments = parser.parse_args()
    spark = build_session()
    examples = (
        spark.read.parquet(arguments.examples)
        if arguments.examples
        else generate_synthetic_examples(spark)
    )
    PiiModel.fit(examples).save(arguments.file)
