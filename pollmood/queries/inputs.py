"""Input tables and intermediate results shared across queries."""

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollmood.execution import spread
from pollmood.operators.engagement import weekly_community_sentiment
from pollmood.operators.scoring import LexiconScorer, score_comments, score_posts
from pollmood.operators.training import build_training_table
from pollmood.operators.weekly import sentiment_vs_approval, weekly_sentiment
from pollmood.plans import names
from pollmood.schemas import TABLES
from pollmood.sources.catalog import Namespace
from pollmood.sources.csv_files import CsvLayout
from pollmood.sources.file_archive import restore_files
from pollmood.sources.landing import LandingFolder
from pollmood.sources.scratch import materialize, create_scratch_folder
from pollmood.sources.tables import load_table, get_table_path

# The six communities that account for most of the discussion.
COMMUNITIES = (
    "civicporch",
    "bluelantern",
    "redgranary",
    "askleftbank",
    "askrightbank",
    "wonkcellar",
)

_RAW_SOURCES = {
    names.RAW_POSTS: "forum_posts",
    names.RAW_COMMENTS: "forum_comments",
    names.RAW_APPROVAL: "approval_days",
}


class Inputs:
    """Query inputs loaded from a data folder. Properties return lazy plans; methods run eagerly."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.folder, name)

    @cached_property
    def posts(self) -> DataFrame:
        return self.table("forum_posts")

    @cached_property
    def comments(self) -> DataFrame:
        return self.table("forum_comments")

    @cached_property
    def daily(self) -> DataFrame:
        return self.table("approval_days")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("sentiment_lexicon")

    @cached_property
    def scorer(self) -> LexiconScorer:
        return LexiconScorer(self.lexicon)

    @property
    def scored_posts(self) -> DataFrame:
        return score_posts(spread(self.posts), self.scorer)

    @property
    def scored_comments(self) -> DataFrame:
        return score_comments(spread(self.comments), self.scorer)

    @property
    def weekly(self) -> DataFrame:
        return weekly_sentiment(self.scored_posts, self.scored_comments)

    @property
    def combined(self) -> DataFrame:
        return sentiment_vs_approval(self.weekly, self.daily)

    @property
    def community_weeks(self) -> DataFrame:
        return weekly_community_sentiment(self.scored_comments, self.posts)

    @property
    def training(self) -> DataFrame:
        return build_training_table(self.community_weeks, self.daily, COMMUNITIES)

    def stored_training(self) -> DataFrame:
        """Materialize the training table to avoid recomputing it on each pass during model fitting."""
        return materialize(self.training)

    def landing(
        self, layout: CsvLayout | None = None, batch_filter: Column | None = None
    ) -> LandingFolder:
        """Restore archived files to a scratch landing folder, optionally filtered by layout and batch."""
        files = self.table("export_files")
        if layout is not None:
            files = files.filter(F.col("file_path").startswith(f"{layout.folder}/"))
        if batch_filter is not None:
            files = files.filter(batch_filter)
        return restore_files(
            spread(files), create_scratch_folder(self.spark, "landing")
        )

    def empty_namespace(self) -> Namespace:
        return Namespace(
            self.spark,
            f"pollmood_{uuid.uuid4().hex}",
            create_scratch_folder(self.spark, "tables"),
        )

    def raw_namespace(self) -> Namespace:
        """Create a namespace with the input posts, comments and daily approval registered as the raw tables."""
        namespace = self.empty_namespace()
        for raw_table, source in _RAW_SOURCES.items():
            namespace.attach_table(
                raw_table, get_table_path(self.folder, source), TABLES[source]
            )
        return namespace
