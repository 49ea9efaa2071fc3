"""Made-up model clients for tests: replies follow a script, calls are counted."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GOOD = (
    "| relevance_score | reasoning | commentary | looked_up_ancestor |\n"
    "|---|---|---|---|\n"
    "| 5 | same | N/A | 0 |"
)
PROSE = "No table here."


def step_reply(step: str) -> str:
    """'good', 'prose', or 'raise <message>'."""
    if step.startswith("raise "):
        raise RuntimeError(step[len("raise "):])
    return GOOD if step == "good" else PROSE


class ScriptClient:
    """Replies by the script named in the prompt's last line; counts calls."""

    def __init__(self, scripts: dict[str, list[str]], counter=None, default: str = "good"):
        self.scripts = scripts
        self.counter = counter
        self.default = default

    def invoke_attempt(self, prompt: str, attempt: int) -> str:
        if self.counter is not None:
            self.counter.add(1)
        script = self.scripts.get(prompt.rsplit("\n", 1)[-1], [self.default] * 5)
        return step_reply(script[attempt - 1])


class PlainClient:
    """A client with only invoke(prompt), answering well."""

    def __init__(self, counter=None):
        self.counter = counter

    def invoke(self, prompt: str) -> str:
        if self.counter is not None:
            self.counter.add(1)
        return GOOD


def script_factory(scripts, counter=None):
    return lambda model: ScriptClient(scripts, counter)


def plain_factory(counter=None):
    return lambda model: PlainClient(counter)


class VariedClient:
    """Replies by prompt length: good, failing once, prose once, or always failing."""

    SCRIPTS = (["good"], ["raise busy", "good"], ["prose", "good"], ["raise down"] * 5)

    def __init__(self, counter=None):
        self.counter = counter

    def invoke_attempt(self, prompt: str, attempt: int) -> str:
        if self.counter is not None:
            self.counter.add(1)
        steps = self.SCRIPTS[len(prompt) % 4]
        return step_reply(steps[min(attempt, len(steps)) - 1])
