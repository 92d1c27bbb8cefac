import os

import pytest
from tokenizers import Tokenizer

from tellerline.llm.bit_sliced import BLOCK_COMPONENTS
from tellerline.llm.blocks import BLOCK_BYTES
from tellerline.llm.jaccard_join import BUNDLE_SHINGLES
from tellerline.llm.pivot_index import LIST_PART_ROWS
from tellerline.llm.repeated_spans import MAX_ANCHOR_SEGMENTS
from tellerline.session import configured

# Low thresholds so a few hundred rows exercise large-corpus code paths: many blocks, split groups and high-frequency anchors.
LARGE_CORPUS_SETTINGS = {
    BLOCK_BYTES.name: 3000,
    BLOCK_COMPONENTS.name: 700,
    BUNDLE_SHINGLES.name: 600,
    LIST_PART_ROWS.name: 40,
    MAX_ANCHOR_SEGMENTS.name: 12,
}


@pytest.fixture
def finely_divided(spark):
    with configured(spark, LARGE_CORPUS_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_corpus(sample_bank):
    return sample_bank


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
