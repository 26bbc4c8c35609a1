"""Run one corpus query on a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from quotelake.llm import queries
from quotelake.session import get_session

QUERIES = (
    queries.source_mixture,
    queries.document_languages,
    queries.repeated_passages,
    queries.exact_neighbours,
    queries.page_texts,
    queries.document_shards,
    queries.url_verdicts,
    queries.near_duplicate_classes,
    queries.approximate_neighbours,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m quotelake.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds documents, pages or embeddings"
        )
        subparser.add_argument("output", help="a folder that doesn't exist yet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
