import pytest

from screenpick.llm.linking import Linker
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    passage = generate_words(40, seed=1)
    long_passage = generate_words(30_000, seed=2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:8],
        " ".join(passage).upper(),
        " ".join(passage[:-1]),
        " ".join(long_passage + passage),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[((-1) ** n * n**12, text) for n, text in enumerate(texts)],
        labels=[
            (0, 1, 0),
            (-1, None, None),
            (2**12, 0, 1),
            (8**12, 1, 0),
            (10**12, 0, 1),
            (77, 1, 1),
        ],
        benchmark=[
            (9, " ".join(passage[5:20])),
            (10, "B, c!"),
            (100, "b c"),
            (3, None),
            (4, "..."),
            (5, "x x"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture
def visits(monkeypatch):
    """Record the document count of each tile searched for links."""
    tile_sizes = []
    original_components = Linker.components

    def components_spy(linker, members, find_links):
        def find_links_spy(tiles):
            tile_sizes.extend(
                tiles.rows.groupBy("tile").count().toArrow()["count"].to_pylist()
            )
            return find_links(tiles)

        return original_components(linker, members, find_links_spy)

    monkeypatch.setattr(Linker, "components", components_spy)
    return tile_sizes
