"""Check that the documented query list matches the query catalog."""

import re
from pathlib import Path

from scorewatch.plans.catalog import get_named_queries


def test_docs_list_every_query_with_its_docstring_summary():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = dict(re.findall(r"^\| `(\w+)` \| (.+) \|$", markdown, re.MULTILINE))
    expected = {
        name: query.__doc__.splitlines()[0]
        for name, query in get_named_queries().items()
    }
    assert documented == expected
