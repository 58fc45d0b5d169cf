import os

import pytest
from tokenizers import Tokenizer

from scopesift.llm import tables


@pytest.fixture(scope="session")
def vocabulary(spark):
    return tables.load_default_vocabulary(spark)


@pytest.fixture(scope="session")
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tables.TOKENIZER_FILE)
    )
