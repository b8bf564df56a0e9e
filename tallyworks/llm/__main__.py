"""Run a corpus query on a data directory and write the result as Parquet."""

import argparse

from tallyworks.llm import queries
from tallyworks.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.language_predictions,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.personal_data_spans,
    queries.nearest_neighbours,
    queries.near_duplicates,
    queries.source_mix,
    queries.piece_encoding,
    queries.repeated_passages,
)


def main() -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m tallyworks.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="the folder that holds the Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    spark = build_session(f"tallyworks {options.query}")
    queries_by_name[options.query](spark, options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
