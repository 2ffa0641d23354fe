from __future__ import annotations

import pytest

from gatecast.llm.piece_model import PieceModel


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load()
