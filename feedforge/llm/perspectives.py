"""Chat formatting from every speaker's point of view.

A dialogue of several speakers gives one training example per speaker: that speaker's turns
become the assistant's and are trained on, everybody else's become turns of named users and
are masked. Everything is DataFrame operations.

The result has one row per turn and perspective, in template form, so that a conversation
of any length is never gathered in one place; the rendered example of a perspective is the
concatenation of ``rendered`` in ``turn`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A turn in the template; a name is shown only for users.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _escaped(text: Column) -> Column:
    """Text in which the template's own marks can't be mistaken for structure."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<¦$1¦>")


def _name(speaker: Column) -> Column:
    """A speaker as shown in a turn's first line: escaped, and on one line."""
    return F.regexp_replace(_escaped(speaker), r"[\r\n\x{85}\x{2028}\x{2029}]+", " ")


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    narrators: tuple[str, ...] = ("system",),
) -> DataFrame:
    """``conv_id, perspective, turn, speaker, role, name, rendered, trained, loss_start, loss_end``.

    Each speaker of a conversation but the ``narrators`` is a perspective. Its turns have
    role ``assistant`` and are ``trained``; characters ``[loss_start, loss_end)`` of
    ``rendered`` (the content and the end mark) count for the loss. Other speakers are
    users with their name; narrators keep their role as theirs and are never trained.

    Defined for odd rows: a null or blank speaker is the user ``unknown`` and no perspective;
    a null text is empty; names lose line ends and the template's marks; repeated turns are all rendered; turns without a conversation are
    left out; a conversation of narrators only has no perspective and gives no rows.
    """
    said = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.nullif(F.trim(F.col(speaker)), F.lit("")).alias("speaker"),
        _escaped(F.coalesce(F.col(text), F.lit(""))).alias("content"),
    )
    narrator = F.coalesce(F.col("speaker").isin(*narrators), F.lit(False)) if narrators else F.lit(False)
    # One row per speaker, counted before the shuffle: a conversation's turns don't meet here.
    speakers = said.where(F.col("speaker").isNotNull() & ~narrator).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    role = F.when(own, "assistant").when(narrator, _name(F.col("speaker"))).otherwise("user")
    name = F.when(F.col("role") == "user", F.coalesce(_name(F.col("speaker")), F.lit("unknown")))
    head = F.concat(F.lit(TURN_START), F.col("role"), F.coalesce(F.concat(F.lit(" name="), F.col("name")), F.lit("")), F.lit("\n"))
    return (
        said.join(speakers, "conv_id")
        .withColumn("trained", own)
        .withColumn("role", role)
        .withColumn("name", name)
        .withColumn("head", head)
        .select(
            "conv_id",
            "perspective",
            "turn",
            "speaker",
            "role",
            "name",
            F.concat("head", "content", F.lit(TURN_END + "\n")).alias("rendered"),
            "trained",
            F.when(F.col("trained"), F.length("head")).cast("int").alias("loss_start"),
            F.when(F.col("trained"), F.length("head") + F.length("content") + len(TURN_END)).cast("int").alias("loss_end"),
        )
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every speaker's view of every conversation in the ``conversations`` table."""
    return rotate_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))


CONVERSATION_PERSPECTIVES_SQL = """
WITH said AS (
    SELECT conv_id, turn, nullif(trim(role), '') AS speaker,
           regexp_replace(coalesce(text, ''), '<\\|(im_start|im_end)\\|>', '<¦\\1¦>', 'g') AS content
    FROM conversations WHERE conv_id IS NOT NULL
), speakers AS (
    SELECT DISTINCT conv_id, speaker AS perspective FROM said WHERE speaker <> 'system'
), cast_roles AS (
    SELECT conv_id, perspective, turn, speaker, content, coalesce(speaker = perspective, false) AS trained,
           CASE WHEN speaker = perspective THEN 'assistant' WHEN speaker = 'system' THEN 'system' ELSE 'user' END AS role
    FROM said JOIN speakers USING (conv_id)
), named AS (
    SELECT *, CASE WHEN role = 'user' THEN coalesce(regexp_replace(speaker, '<\\|(im_start|im_end)\\|>', '<¦\\1¦>', 'g'), 'unknown') END AS name FROM cast_roles
), headed AS (
    SELECT *, '<|im_start|>' || role || coalesce(' name=' || name, '') || chr(10) AS head FROM named
)
SELECT conv_id, perspective, turn, speaker, role, name, head || content || '<|im_end|>' || chr(10) AS rendered, trained,
       CASE WHEN trained THEN length(head) END::INTEGER AS loss_start,
       CASE WHEN trained THEN length(head) + length(content) + 10 END::INTEGER AS loss_end
FROM headed
"""
