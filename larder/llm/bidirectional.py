"""A bidirectional gated recurrent network that labels every byte of a text, in numpy.

One layer reads a stretch of bytes forwards, another backwards; what both know at
a position gives the odds of each label there. All stretches have the same length
and run side by side. Byte 0 fills up stretches of shorter texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNITS = 8
#: Bytes that the network reads at once. Training goes back through a whole stretch.
STRETCH = 96
#: Stretches read side by side.
LANES = 512


@dataclass
class ByteLabeller:
    """Weights by direction: forwards, backwards.

    Inputs and recurrent weights come apart by what they feed, in the first axis:
    update gate, reset gate, new state.
    """

    inputs: np.ndarray  # 3 x 2 x 256 x units
    recurrent: np.ndarray  # 3 x 2 x units x units
    outputs: np.ndarray  # 2 x units x labels
    bias: np.ndarray

    @classmethod
    def new(cls, labels: int, units: int = UNITS, seed: int = 5) -> ByteLabeller:
        rng = np.random.default_rng(seed)
        random = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        return cls(random(3, 2, 256, units), random(3, 2, units, units), random(2, units, labels), np.zeros(labels, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def _states(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States at each position: directions x steps x lanes x units."""
        steps, lanes = x.shape
        units = self.recurrent.shape[-1]
        states = np.empty((2, steps, lanes, units), np.float32)
        state = np.zeros((2, lanes, units), np.float32)
        given = np.empty((3, 2, lanes, units), np.float32)
        for t in range(steps):
            for part in range(3):
                for way, at in enumerate((t, steps - 1 - t)):
                    np.take(self.inputs[part, way], x[at], axis=0, out=given[part, way], mode="clip")
            own = state @ self.recurrent
            gates = given[:2] + own[:2]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates
            new = reset * own[2]
            new += given[2]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((state, own[2], update, reset, new))
            state = state - new
            state *= update
            state += new
            states[0, t], states[1, steps - 1 - t] = state
        return states

    def _odds(self, states: np.ndarray) -> np.ndarray:
        """Probability of each label at each position: steps x lanes x labels."""
        both = states.reshape(2, -1, states.shape[-1]) @ self.outputs
        odds = both[0]
        odds += both[1]
        odds += self.bias
        # States lie within -1 and 1, so these sums stay far from overflow.
        np.exp(np.minimum(odds, 80, out=odds), out=odds)
        odds /= odds @ np.ones((len(self.bias), 1), np.float32)
        return odds.reshape(*states.shape[1:3], -1)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean label probabilities over all bytes of each text; zeros for an empty text.

        Longer texts are read in stretches. The last one ends with the text and
        overlaps the one before it; bytes that were labelled there count once.
        """
        sizes = np.array([len(t) for t in texts], np.int64)
        sums = np.zeros((len(texts), len(self.bias)))
        # Texts shorter than a stretch are read with the filling behind them.
        whole = np.frombuffer(b"".join(t.ljust(STRETCH, b"\0") if t else t for t in texts), np.uint8)
        held = np.where(sizes > 0, np.maximum(sizes, STRETCH), 0)
        pieces = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(texts)), pieces)
        first = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        start = np.minimum(first, held[text] - STRETCH)
        offset = (np.cumsum(held) - held)[text]
        position = np.arange(STRETCH)[:, None]
        for a in range(0, len(text), LANES):
            part = slice(a, a + LANES)
            at = start[part] + position
            odds = self._odds(self._states(whole[offset[part] + at]))
            odds *= ((at >= first[part]) & (at < sizes[text[part]]))[..., None]
            np.add.at(sums, text[part], odds.sum(axis=0))
        return sums / np.maximum(sizes, 1)[:, None]

    def slopes(self, x: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over the bytes of stretches (steps x lanes), and its slope by each weight.

        Backpropagation through time, over both directions at once. `label` is one label for
        each lane; filling has none.
        """
        kept: list = []
        states = self._states(x, kept)
        steps, lanes = x.shape
        off = self._odds(states)
        counted = (x != 0)[..., None] / max(1, np.count_nonzero(x))
        lane = np.arange(lanes)
        loss = -float((np.log(off[:, lane, label] + 1e-30) * counted[..., 0]).sum())
        off[:, lane, label] -= 1
        off = (off * counted).astype(np.float32).reshape(x.size, -1)
        back = (off @ self.outputs.transpose(0, 2, 1)).reshape(states.shape)
        inputs, recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        given = np.empty((3, *states.shape), np.float32)
        later = np.zeros_like(kept[0][0])
        for t in range(steps - 1, -1, -1):
            before, own, update, reset, new = kept[t]
            slope = later + np.stack((back[0, t], back[1, steps - 1 - t]))
            inner = slope * (1 - update) * (1 - new * new)
            sums = np.stack((slope * (before - new) * update * (1 - update), inner * own * reset * (1 - reset), inner))
            given[:, 0, t], given[:, 1, steps - 1 - t] = sums[:, 0], sums[:, 1]
            sums[2] *= reset
            recurrent += before.transpose(0, 2, 1) @ sums
            later = slope * update + (sums @ self.recurrent.transpose(0, 1, 3, 2)).sum(axis=0)
        order = np.argsort(x, axis=None, kind="stable")
        values, starts = np.unique(x.ravel()[order], return_index=True)
        inputs[:, :, values] = np.add.reduceat(given.reshape(3, 2, x.size, -1)[:, :, order], starts, axis=2)
        flat = states.reshape(2, x.size, -1)
        return loss, [inputs, recurrent, flat.transpose(0, 2, 1) @ off, off.sum(axis=0)]

    def train(self, x: np.ndarray, label: np.ndarray, steps: int, lanes: int = 128, rate: float = 0.01, seed: int = 7) -> None:
        """Take `steps` Adam steps, each on some of the stretches (steps x stretches), in random order, again and again."""
        rng = np.random.default_rng(seed)
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parts()]
        order = np.zeros(0, np.int64)
        for n in range(1, steps + 1):
            while len(order) < lanes:
                order = np.concatenate((order, rng.permutation(x.shape[1])))
            some, order = order[:lanes], order[lanes:]
            for part, g, (mean, square) in zip(self.parts(), self.slopes(x[:, some], label[some])[1], moments):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                part -= rate * (1 - (n - 1) / steps) * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-7)
