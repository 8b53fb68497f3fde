"""Run one operator over all documents in a data folder: `python -m moderato.llm NAME DATA OUTPUT`."""

import argparse

from moderato.llm import queries
from moderato.session import build_session

QUERIES = (
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.license_findings,
    queries.exact_copies,
    queries.near_copy_components,
    queries.token_counts,
    queries.source_mix,
    queries.packed_pieces,
)


def main() -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="moderato.llm",
        description="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the above"
    )
    parser.add_argument(
        "data",
        help="folder that holds documents.parquet and, for the classifiers, labels.parquet",
    )
    parser.add_argument("output", help="new folder for the result as Parquet")
    args = parser.parse_args()
    queries_by_name[args.name](
        build_session(f"moderato {args.name}"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
