"""The two-level taxonomy of film aspects."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from review_aspects.functions.constants import typed_literal, create_local_df

# A taxonomy defines score vector positions and report rows, so it is held in memory like a
# schema. This limit bounds the size of everything derived from it.
MAX_ASPECTS = 1_000

ASPECTS_SCHEMA = "aspect_id bigint, aspect string, label string, parent_id bigint"


@dataclass(frozen=True)
class Aspect:
    """A review topic. A leaf aspect has a parent and a term dictionary; a parent has neither."""

    aspect_id: int
    name: str
    label: str
    parent_id: int | None = None


class Taxonomy:
    """Aspects sorted by ID, the order used in score vectors and reports."""

    def __init__(self, aspects: Iterable[Aspect]):
        self.aspects = tuple(sorted(aspects, key=lambda aspect: aspect.aspect_id))
        self.ids = [aspect.aspect_id for aspect in self.aspects]
        if len(self.ids) > MAX_ASPECTS:
            raise ValueError(f"a taxonomy may have at most {MAX_ASPECTS} aspects")
        if len(set(self.ids)) < len(self.ids):
            raise ValueError("aspect ids must be unique")
        self.leaves = tuple(
            aspect for aspect in self.aspects if aspect.parent_id is not None
        )
        self.parents = tuple(
            aspect for aspect in self.aspects if aspect.parent_id is None
        )
        self.leaf_ids = [leaf.aspect_id for leaf in self.leaves]

    @classmethod
    def from_frame(cls, aspects: DataFrame) -> "Taxonomy":
        """Load ``aspect_id, aspect, label, parent_id`` rows; raise if over ``MAX_ASPECTS``."""
        rows = aspects.select("aspect_id", "aspect", "label", "parent_id").take(
            MAX_ASPECTS + 1
        )
        return cls(Aspect(*row) for row in rows)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the aspects as a DataFrame with an added ``parent_label`` column."""
        rows = [
            (*astuple(aspect), self.parent_label(aspect)) for aspect in self.aspects
        ]
        return create_local_df(spark, rows, f"{ASPECTS_SCHEMA}, parent_label string")

    def to_column(self) -> Column:
        """Return the aspects as an array literal, each with its leaf IDs in ``members``."""
        return typed_literal(
            [
                {
                    "aspect_id": aspect.aspect_id,
                    "aspect": aspect.name,
                    "label": aspect.label,
                    "members": self.members(aspect.aspect_id),
                }
                for aspect in self.aspects
            ],
            "array<struct<aspect_id bigint, aspect string, label string, members array<bigint>>>",
        )

    def is_leaf(self) -> Column:
        """Return a predicate that is true where ``aspect_id`` identifies a leaf aspect."""
        return array_contains(
            typed_literal(self.leaf_ids, "array<bigint>"), col("aspect_id")
        )

    def members(self, aspect_id: int) -> list[int]:
        """Return the leaf IDs that roll up to an aspect: itself if a leaf, else its children."""
        if aspect_id in self.leaf_ids:
            return [aspect_id]
        return [leaf.aspect_id for leaf in self.leaves if leaf.parent_id == aspect_id]

    def credited(self, leaf_id: Column) -> Column:
        """Return an array of the aspect IDs that a leaf rolls up to: its own and its parent's."""
        rollup_ids = defaultdict(list)
        for aspect_id in self.ids:
            for member_id in self.members(aspect_id):
                rollup_ids[member_id].append(aspect_id)
        return typed_literal(rollup_ids, "map<string, array<bigint>>")[
            leaf_id.cast("string")
        ]

    def parent_label(self, aspect: Aspect) -> str | None:
        """Return the label of the aspect's parent, or None if it has no parent in the taxonomy."""
        return next(
            (a.label for a in self.aspects if a.aspect_id == aspect.parent_id), None
        )


# The standard film aspects: ID, English name, Chinese label (used in reports and dictionary
# paths) and parent ID.
FILM_ASPECTS = Taxonomy(
    [
        Aspect(0, "production", "制作"),
        Aspect(1, "company", "出品公司", 0),
        Aspect(2, "location", "选景", 0),
        Aspect(3, "director", "导演", 0),
        Aspect(4, "screenwriter", "编剧", 0),
        Aspect(5, "theme", "主题"),
        Aspect(6, "style", "风格", 5),
        Aspect(7, "subject", "题材内容", 5),
        Aspect(8, "plot", "剧情"),
        Aspect(9, "opening", "开头", 8),
        Aspect(10, "development", "发展", 8),
        Aspect(11, "ending", "结局", 8),
        Aspect(12, "laughs", "笑点", 8),
        Aspect(13, "tears", "泪点", 8),
        Aspect(14, "audiovisual", "视听"),
        Aspect(15, "action", "动作", 14),
        Aspect(16, "picture", "画面", 14),
        Aspect(17, "camera", "镜头", 14),
        Aspect(18, "music", "音乐", 14),
        Aspect(19, "characters", "角色"),
        Aspect(20, "male_lead", "男主角", 19),
        Aspect(21, "female_lead", "女主角", 19),
        Aspect(22, "villain", "反派", 19),
        Aspect(23, "supporting", "配角", 19),
    ]
)
