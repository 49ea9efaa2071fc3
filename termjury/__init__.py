"""termjury: grade table rows with language models, as Spark jobs.

The library reviews candidate clinical concepts against the conditions they
are meant to describe.  It prepares the candidates (filter, de-duplicate,
render as text), builds prompts, calls every chosen model from the executors
with bounded retries, parses the one-row Markdown verdict tables that come
back, and keeps a results table from which an interrupted run resumes.

Every step is a DataFrame -> DataFrame operator; see the subpackages:

* ``sources``   - reading the input tables and the results store
* ``functions`` - column expressions (concept text, prompts, reply parsing)
* ``operators`` - preparation, task building, model calls, reports
* ``plans``     - the end-to-end review runs (one set, the whole worklist)
* ``streaming`` - incremental versions driven by Structured Streaming
* ``jobs``      - ready-made jobs over a folder of tables
"""

__version__ = "0.1.0"
