"""Run model inference on a stream of prompts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tokenloom.model.network import Model
from tokenloom.operators.embeddings import Embeddings
from tokenloom.operators.generation import distinct_prompts, request_answerer
from tokenloom.settings import PLAIN_STYLE, PromptStyle
from tokenloom.sources.keyed_table import KeyedTable
from tokenloom.streaming.sinks import start_sink


def answer_prompts(
    requests: DataFrame,
    model: Model,
    embeddings: Embeddings,
    location: str,
    style: PromptStyle = PLAIN_STYLE,
    available_now: bool = False,
) -> StreamingQuery:
    """Upsert one answer per ``prompt_id`` into the ``KeyedTable`` at ``location``.

    A redelivered request produces the same answer and overwrites the stored row, so the query is
    stateless. The model and the embeddings are broadcast once for the whole stream.
    """
    generate_answers = request_answerer(model, embeddings, style)
    table = KeyedTable(requests.sparkSession, location)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        answers = generate_answers(distinct_prompts(batch))
        table.upsert(
            answers.drop("prompt", "n_tokens"), ["prompt_id"], batch_id=batch_id
        )

    return start_sink(requests, location, upsert_batch, available_now)
