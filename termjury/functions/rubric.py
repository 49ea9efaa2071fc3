"""The default grading instructions placed at the head of every prompt."""

DEFAULT_RUBRIC = """A researcher is listing the terms that find patients with a condition in
coded health records. You get the condition and one term, with its other names
and the broader terms above it. Say what the study should do with the term.

Grade the term by what a patient's record with it tells about the condition:
5 - the patient has it: always include the term
4 - the patient very probably has it: include the term unless the study is strict
3 - it may be either way: a person has to look at such records
2 - seldom more than a hint: include the term only to miss nobody
1 - nothing: leave the term out

Judge by the term's own names. Where they can be read in several ways, let the
broader terms decide, and note that with 1 under looked_up_ancestor, else 0.
Under reasoning, name the fact that settled the grade. Under commentary, tell
the researcher what to check for grades 2 and 3, and put a dash for the rest.

Reply with this Markdown table alone, filled in with a single row:

| relevance_score | reasoning | commentary | looked_up_ancestor |
|---|---|---|---|
"""
