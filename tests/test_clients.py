"""The chat-completions client, driven through a fake transport (no network)."""

import json

from termjury.clients import ChatCompletionsFactory, factory_from_models
from termjury.operators.evaluate import review_task


class FakeService:
    """Stands in for a remote service; replies are made up for the test."""

    def __init__(self, content):
        self.content = content
        self.requests = []

    def __call__(self, request, timeout):
        self.requests.append((request.full_url, dict(request.header_items()), json.loads(request.data)))
        return json.dumps({"choices": [{"message": {"content": self.content}}]}).encode()


def test_request_and_reply(monkeypatch):
    monkeypatch.setenv("TEST_MODEL_KEY", "made-up-key")
    table = "| relevance_score | reasoning | commentary | looked_up_ancestor |\n|---|---|---|---|\n| 4 | close | N/A | 0 |"
    service = FakeService(table)
    factory = factory_from_models(
        [{"model_name": "grader_a", "deployment": "a-2026", "temperature": 0.2}],
        "https://models.example/v1/",
        "TEST_MODEL_KEY",
        transport=service,
    )
    client = factory("grader_a")
    out = review_task(lambda prompt, attempt: client.invoke(prompt), "grade this")
    url, headers, body = service.requests[0]
    assert url == "https://models.example/v1/chat/completions"
    assert headers["Authorization"] == "Bearer made-up-key"
    assert body == {"model": "a-2026", "temperature": 0.2, "messages": [{"role": "user", "content": "grade this"}]}
    assert out[:4] == ("4", "close", "N/A", "0") and out[8] is True and out[9] == 1


def test_unknown_model_is_sent_by_name():
    service = FakeService("no table")
    client = ChatCompletionsFactory("https://models.example/v1", transport=service)("other")
    assert client.invoke("p") == "no table"
    assert service.requests[0][2]["model"] == "other" and "Authorization" not in service.requests[0][1]
