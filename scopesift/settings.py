"""Job settings, with defaults for detecting Scope 3 disclosures in annual reports."""

from dataclasses import dataclass, fields

SEED = 42

# 1 if the text discloses Scope 3 emissions, otherwise 0.
LABELS = (0, 1)

LOGISTIC_REGRESSION = "logistic_regression"
SVM = "svm"
NETWORK = "network"
# Tie-break order for models with equal scores; earlier entries take priority.
MODEL_ORDER = (LOGISTIC_REGRESSION, SVM, NETWORK)

# Scores and losses within this absolute tolerance are treated as equal.
MODEL_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CrawlSettings:
    """URL patterns for crawling report sites and identifying report links."""

    industries: tuple[str, ...] = (
        "energy",
        "technology",
        "manufacturing",
        "finance",
        "automotive",
        "food",
        "healthcare",
        "retail",
    )
    pages_per_industry: int = 5
    # Format string that takes an industry and a page number.
    directory_path: str = "/company-directory/industry/%s?page=%d"
    directory_marker: str = "/company-directory/"
    company_marker: str = "/Company/"
    report_suffix: str = ".pdf"
    report_marker: str = "annual-report"
    years: tuple[int, ...] = tuple(range(2020, 2026))
    min_links: int = 50

    def __post_init__(self):
        if self.directory_marker not in self.directory_path:
            raise ValueError("directory_path must contain directory_marker")


@dataclass(frozen=True)
class ExcerptSettings:
    """Settings for extracting a report's excerpt. Anchors are lower-case keywords in descending priority."""

    anchors: tuple[str, ...] = (
        "scope",
        "emissions",
        "sustainability",
        "environmental",
        "climate",
    )
    min_chars: int = 500
    max_chars: int = 1000


@dataclass(frozen=True)
class Lexicon:
    """Lower-case phrases that set each flag of the labelling rule, matched as substrings."""

    scope1: tuple[str, ...] = ("scope 1", "scope i", "ghg scope 1")
    scope2: tuple[str, ...] = ("scope 2", "scope ii", "ghg scope 2")
    scope3: tuple[str, ...] = ("scope 3", "scope iii", "ghg scope 3")
    reporting: tuple[str, ...] = (
        "reported",
        "disclosed",
        "disclosure",
        "report",
        "emissions inventory",
        "calculated",
        "measured",
    )
    environmental: tuple[str, ...] = (
        "sustainability",
        "carbon footprint",
        "environmental impact",
        "climate strategy",
    )
    future: tuple[str, ...] = ("plan to", "intend to", "will", "future", "aim to")

    def by_flag(self) -> dict[str, tuple[str, ...]]:
        return {field.name: getattr(self, field.name) for field in fields(self)}


@dataclass(frozen=True)
class LabelingSettings:
    """Settings for building a labelled record from a report's filename and text."""

    excerpt: ExcerptSettings = ExcerptSettings()
    lexicon: Lexicon = Lexicon()
    # Parse filenames as EXCHANGE_TICKER_YEAR if True, otherwise as TICKER_EXCHANGE_YEAR.
    exchange_first: bool = True


@dataclass(frozen=True)
class DatasetSettings:
    """Sampling settings for a balanced training set. ``cap`` limits rows per label; None means no limit."""

    cap: int | None = 168
    min_files: int = 50
    seed: int = SEED


@dataclass(frozen=True)
class TokenizerSettings:
    """Settings for tokenising text into terms.

    Single-character tokens are dropped by default, so 'Scope 1' and 'Scope 3' produce the same terms;
    set ``min_token_chars=1`` to distinguish them.
    """

    # None uses Spark's default English stop words.
    stop_words: tuple[str, ...] | None = None
    min_token_chars: int = 2
    max_words: int = 2
    vocabulary_size: int = 600


@dataclass(frozen=True)
class TuningSettings:
    """Grid search settings for the linear classifiers' regularisation parameter."""

    models: tuple[str, ...] = (LOGISTIC_REGRESSION, SVM)
    grid: tuple[float, ...] = (0.1, 0.5, 1.0)
    folds: int = 5


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters and early stopping settings for the small neural classifier on reduced embeddings."""

    components: int = 15
    hidden_units: int = 64
    dropout: float = 0.1
    weight_decay: float = 1e-4
    learning_rate: float = 3e-3
    batch_size: int = 16
    # Approximate rows per shard. Each epoch trains one model replica per shard and averages the replicas.
    shard_rows: int = 4096
    max_epochs: int = 20
    patience: int = 3


@dataclass(frozen=True)
class TrainingSettings:
    """Top-level settings for the training job."""

    terms: TokenizerSettings = TokenizerSettings()
    tuning: TuningSettings = TuningSettings()
    network: NetworkSettings = NetworkSettings()
    smote_neighbors: int = 2
    # False uses approximate nearest-neighbour search, which scales to very large classes.
    exact_neighbors: bool = True
    # Dimension of precomputed embeddings; an encoder defines its own dimension.
    embedding_width: int = 64
    seed: int = SEED
