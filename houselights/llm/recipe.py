"""Production settings for the corpus operators, shared by the predefined queries and the pipeline."""

from __future__ import annotations

from houselights.llm.hard_negatives import HardNegativeMiner
from houselights.llm.jaccard import JaccardJoin
from houselights.llm.mixing import BlockMixer
from houselights.llm.packing import TieredPacker
from houselights.llm.permutation_index import PermutationIndexer
from houselights.llm.prefix_trie import TrieBuilder
from houselights.llm.projection_forest import ProjectionForest
from houselights.llm.quality import QualityRules
from houselights.llm.substring_dedup import SubstringDedup
from houselights.llm.suffix_dedup import SuffixArrayDedup
from houselights.llm.token_files import TokenWriter
from houselights.llm.url_filter import ALLOW, BLOCK

QUALITY_RULES = QualityRules()
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

JACCARD_JOIN = JaccardJoin(shingle_words=5, percent=80)
PROJECTION_FOREST = ProjectionForest(threshold=0.95)
SUFFIX_ARRAY_DEDUP = SuffixArrayDedup(window_bytes=100)
SUBSTRING_DEDUP = SubstringDedup(window_words=20)

SOURCE_WEIGHTS = (5, 2, 1)
BLOCK_MIXER = BlockMixer(share=1.0, max_epochs=3)

TOKEN_WRITER = TokenWriter("word_bpe_49k.json", end_id=2)
TIERED_PACKER = TieredPacker(
    "byte_bpe_50k.json", end_id=1, tiers=(256, 512, 1024, 2048), least_piece=16
)

PERMUTATION_INDEXER = PermutationIndexer()
HARD_NEGATIVE_MINER = HardNegativeMiner(
    positives=5, negatives=10, least_percent=30, most_percent=90, scale=256
)
TRIE_BUILDER = TrieBuilder()
