import pytest

from gaugeline.llm.pieces import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()
