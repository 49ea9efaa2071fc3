"""A model client for services that speak the common chat-completions protocol.

``ChatCompletionsFactory(base_url, key_variable)`` is a picklable client
factory for the review runs: executors build one ``ChatCompletionsClient``
per model and task.  The API key is read on the executor from the
environment variable the caller names, so it never enters a plan, a column
or a pickled closure.  Each call is one HTTP request without retries; the
review's five-attempt loop decides whether to call again.
"""

from __future__ import annotations

import json
import os
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

Transport = Callable[[urllib.request.Request, float], bytes]


def _urlopen(request: urllib.request.Request, timeout: float) -> bytes:
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass
class ChatCompletionsClient:
    """Sends one user message and returns the first choice's message text."""

    base_url: str
    model: str
    api_key: str | None = None
    temperature: float = 0.0
    timeout: float = 120.0
    headers: Mapping[str, str] = field(default_factory=dict)
    transport: Transport = _urlopen

    def request(self, prompt: str) -> urllib.request.Request:
        body = {
            "model": self.model,
            "temperature": self.temperature,
            "messages": [{"role": "user", "content": prompt}],
        }
        headers = {"Content-Type": "application/json", **self.headers}
        if self.api_key:
            headers["Authorization"] = f"Bearer {self.api_key}"
        url = self.base_url.rstrip("/") + "/chat/completions"
        return urllib.request.Request(url, json.dumps(body).encode("utf-8"), headers, method="POST")

    def invoke(self, prompt: str) -> str:
        reply = json.loads(self.transport(self.request(prompt), self.timeout))
        return reply["choices"][0]["message"]["content"]


@dataclass
class ChatCompletionsFactory:
    """Client factory: model name -> client, with the key read on the executor.

    ``deployments`` maps a model name (the ``llm_model`` value) to the name the
    service knows it by; unmapped names are sent as they are.
    """

    base_url: str
    key_variable: str | None = None
    deployments: Mapping[str, str] = field(default_factory=dict)
    temperatures: Mapping[str, float] = field(default_factory=dict)
    timeout: float = 120.0
    transport: Transport = _urlopen

    def __call__(self, model_name: str) -> ChatCompletionsClient:
        key = os.environ.get(self.key_variable) if self.key_variable else None
        return ChatCompletionsClient(
            base_url=self.base_url,
            model=self.deployments.get(model_name, model_name),
            api_key=key,
            temperature=self.temperatures.get(model_name, 0.0),
            timeout=self.timeout,
            transport=self.transport,
        )


def factory_from_models(models_rows, base_url: str, key_variable: str | None = None, **kw) -> ChatCompletionsFactory:
    """A factory from grader-model rows (model_name, deployment, temperature)."""
    rows = list(models_rows)
    return ChatCompletionsFactory(
        base_url=base_url,
        key_variable=key_variable,
        deployments={r["model_name"]: r["deployment"] for r in rows},
        temperatures={r["model_name"]: r["temperature"] for r in rows},
        **kw,
    )
