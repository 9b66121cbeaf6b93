"""Topics as communities of phrases, and summaries without repetition. All calls here are made up."""

from callpulse.functions.text import caller_text
from callpulse.operators.topics import communities, discover_topics, without_names

CLOSING = "Customer: Many thanks, goodbye now."


def calls(spark, openings):
    return spark.createDataFrame([(f"Agent: Hello there.\nCustomer: {said}\n{CLOSING}",) for said in openings], "transcript string")


def test_topics_leave_out_names_and_closing_courtesies(spark):
    said = [f"My new Zephyr {k % 5} kettle leaks water." if k % 2 else "The parcel went to another street, Zephyr or not."
            for k in range(40)]
    docs = calls(spark, said).select(caller_text(without_names("transcript")).alias("text"))
    topics = {r.topic: r for r in discover_topics(docs, "text").collect()}
    assert len(topics) == 2 and all(r.calls == 20 and r.share == 0.5 for r in topics.values())
    phrases = [set(r.phrases) for r in topics.values()]
    assert {"kettle leaks", "water"} in [p & {"kettle leaks", "water", "parcel"} for p in phrases]
    assert not any({"zephyr", "thanks", "goodbye"} & p for p in phrases)
    assert discover_topics(docs.limit(0), "text").isEmpty()


def test_communities_follow_the_links():
    weights = {("a", "b"): 1.0, ("b", "c"): 1.0, ("a", "c"): 1.0, ("c", "d"): 0.1, ("d", "e"): 1.0}
    assert sorted(map(sorted, communities(weights))) == [["a", "b", "c"], ["d", "e"]]
    assert communities({}) == []
