"""LLM-based post tagging and digest summarisation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.functions.text import format_nullable
from tagrip.operators.joins import lookup_join
from tagrip.operators.posts.digests import build_digest_chunks
from tagrip.operators.posts.model_calls import CallPolicy, Model, with_model_replies
from tagrip.operators.posts.replies import (
    MAX_TAGS,
    MIN_TAGS,
    TAG_CHARACTERS,
    is_well_formed,
    with_parsed_tags,
)
from tagrip.operators.ranking import top_n_multilevel
from tagrip.sources.scratch import materialise

TAGGING_INSTRUCTION = (
    "Tag this social post about traded tokens. Include every $cashtag, #hashtag and @handle in it, and the names "
    "of the projects it discusses, all in lower case. Prefer an existing tag to a new one that means the same, "
    'and never give a banned tag. Answer with JSON of the form {"tags": ["..."]}.'
)
SUMMARY_INSTRUCTION = "These social posts share one tag. Sum up briefly what a reader most needs to know from them."
MERGING_INSTRUCTION = "These are summaries of consecutive posts that share one tag. Merge them into one brief summary."
TAGGING_TEMPERATURE = 0.3
SUMMARY_TEMPERATURE = 0.6

MAX_PROMPT_CHARACTERS = 16_000_000
MAX_CHUNK_CHARACTERS = 16_000
SUMMARIES_PER_MERGE = 8

# JSON schema for tagging replies.
REPLY_SCHEMA = {
    "type": "object",
    "properties": {
        "tags": {
            "type": "array",
            "items": {"type": "string", "pattern": f"^{TAG_CHARACTERS}+$"},
            "minItems": MIN_TAGS,
            "maxItems": MAX_TAGS,
        }
    },
    "required": ["tags"],
    "additionalProperties": False,
}


class PromptTooLongError(ValueError):
    """Raised when the prompt exceeds its size limit. Tag lists and examples are never truncated."""


@dataclass(frozen=True)
class TaggingPrompt:
    """System prompt sent with every post: an instruction, the full existing and banned lists, and few-shot examples.

    ``examples`` has the columns content and tags. Examples are ordered by ascending ``pos`` if that
    column exists, otherwise by content. Set ``max_characters`` to fit the model's context window.
    """

    vocabulary: DataFrame
    instruction: str = TAGGING_INSTRUCTION
    examples: DataFrame | None = None
    max_characters: int = MAX_PROMPT_CHARACTERS

    def text(self) -> str:
        """Render the prompt as newline-terminated lines, checking its size before collecting to the driver."""
        tags_df = (
            self.vocabulary.where("kind IN ('existing', 'banned')")
            .select("kind", "tag")
            .distinct()
        )
        fragments_df = tags_df.selectExpr("kind", "0L AS pos", "tag AS piece")
        if self.examples is not None:
            example_text = F.format_string(
                "Post: %s\nTags: %s\n",
                format_nullable("content"),
                F.concat_ws(", ", "tags"),
            )
            pos = (
                F.coalesce("pos", F.lit(0))
                if "pos" in self.examples.columns
                else F.lit(0)
            )
            fragments_df = fragments_df.union(
                self.examples.select(F.lit("example"), pos, example_text)
            )
        fragments_df = materialise(fragments_df, "prompt-pieces")
        self._check(fragments_df.agg(F.sum(F.length("piece"))).first()[0] or 0)

        sorted_rows = sorted(fragments_df.collect())
        existing, banned, examples = (
            separator.join(
                fragment for row_kind, _, fragment in sorted_rows if row_kind == kind
            )
            for kind, separator in (
                ("existing", ", "),
                ("banned", ", "),
                ("example", ""),
            )
        )
        text = f"{self.instruction}\nExisting: {existing}\nBanned: {banned}\n{examples}"
        self._check(len(text))
        return text

    def _check(self, length: int) -> None:
        if length > self.max_characters:
            raise PromptTooLongError(
                f"the prompt needs {length} characters or more, but may have {self.max_characters}"
            )


def select_few_shot_examples(
    posts: DataFrame, vocabulary: DataFrame, limit: int
) -> DataFrame:
    """Return pos, content and tags for the latest posts with non-null content and valid stored tags."""
    has_valid_tags = F.size("tags").between(MIN_TAGS, MAX_TAGS) & F.forall(
        "tags", is_well_formed
    )
    candidates_df = posts.where(F.col("content").isNotNull() & has_valid_tags).select(
        "post_id", "posted_at", "content", "tags"
    )
    banned_df = vocabulary.where("kind = 'banned'").select("tag")
    excluded_df = lookup_join(
        candidates_df.select("post_id", F.explode("tags").alias("tag")),
        banned_df,
        ["tag"],
        "left_semi",
    )
    valid_df = candidates_df.join(excluded_df, "post_id", "left_anti")
    latest_df = top_n_multilevel(
        valid_df, [F.desc_nulls_last("posted_at"), F.col("post_id")], limit
    )
    return latest_df.select("pos", "content", "tags")


def build_tagging_requests(posts: DataFrame, prompt: TaggingPrompt) -> DataFrame:
    """Build the ``system_text`` and ``user_text`` of the tagging request for each post_id."""
    user_text = F.concat(F.lit("Post: "), format_nullable("content"))
    return posts.select(
        "post_id",
        F.lit(prompt.text()).alias("system_text"),
        user_text.alias("user_text"),
    )


def send_tagging_requests(
    requests: DataFrame, model: Model, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Send requests with the reply schema and return ``tags`` per post_id, or an ``error`` on failure."""
    replies_df = with_parsed_tags(
        with_model_replies(requests, model, policy, TAGGING_TEMPERATURE, REPLY_SCHEMA)
    )
    return replies_df.selectExpr(
        "post_id", "tags", "if(tags IS NULL, coalesce(error, status), NULL) AS error"
    )


def tag_with_model(
    posts: DataFrame,
    prompt: TaggingPrompt,
    model: Model,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Build and send a tagging request per post. Posts are repartitioned first to avoid shuffling the prompt."""
    repartitioned_df = policy.shared_out(posts.select("post_id", "content"), "post_id")
    return send_tagging_requests(
        build_tagging_requests(repartitioned_df, prompt), model, policy
    )


def summarise_with_model(
    entries: DataFrame,
    model: Model,
    policy: CallPolicy = CallPolicy(),
    part_characters: int = MAX_CHUNK_CHARACTERS,
) -> DataFrame:
    """Return a trimmed ``summary`` of each tag's digest entries, or an empty one and an ``error`` if a call fails.

    Long digests are split into chunks of bounded size, whose summaries are merged hierarchically
    until one remains. Each level is materialised so that model calls are not repeated.
    """
    chunks_df = build_digest_chunks(entries, part_characters)
    summaries_df = materialise(
        _summarise_chunks(chunks_df, SUMMARY_INSTRUCTION, model, policy), "summaries"
    )
    while not summaries_df.where("part > 0").isEmpty():
        groups_df = summaries_df.groupBy(
            "tag", F.expr(f"part DIV {SUMMARIES_PER_MERGE} AS part")
        ).agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("part", "body")))["body"], "\n"
            ).alias("text"),
            F.min("error").alias("error"),
            F.expr("count(*) > 1 AND count(error) = 0 AS to_merge"),
        )
        merged_df = _summarise_chunks(
            groups_df.where("to_merge"), MERGING_INSTRUCTION, model, policy
        )
        summaries_df = materialise(
            merged_df.union(groups_df.where("NOT to_merge").drop("to_merge")),
            "summaries",
        )
    return summaries_df.selectExpr(
        "tag", "if(error IS NULL, body, '') AS summary", "error"
    )


def _summarise_chunks(
    chunks: DataFrame, instruction: str, model: Model, policy: CallPolicy
) -> DataFrame:
    user_text = F.format_string("Tag: %s\n%s", "tag", "text").alias("user_text")
    repartitioned_df = policy.shared_out(chunks, "tag", "part")
    requests_df = repartitioned_df.select(
        "tag", "part", F.lit(instruction).alias("system_text"), user_text
    )
    return with_model_replies(requests_df, model, policy, SUMMARY_TEMPERATURE)
