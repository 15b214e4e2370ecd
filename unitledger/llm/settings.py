"""Production settings shared by the named queries and the corpus pipeline."""

from unitledger.llm.mixing import MixConfig

# The fold held out from training to evaluate each type of model.
LANGUAGE_FOLD = 0
SCORING_FOLD = 1

# Keep a document if its top language is at least as probable as all others combined.
MIN_LANGUAGE_SCORE = 0.5

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_SOURCE_NUMBERS = {"web": range(10), "news": range(10, 16), "books": range(16, 20)}

# A corpus-sized mix that upweights edited text and lower-resource languages, with at most two epochs per document.
RECIPE = MixConfig(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _SOURCE_NUMBERS.items()
        for source_id in source_ids
    },
    other_domain="web",
    domain_weights={"web": 5, "news": 3, "books": 2},
    language_weights={"en": 3},
    max_epochs=2,
    seed=17,
)
