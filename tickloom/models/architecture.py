"""Convolutional network architectures: blocks of convolution, normalization, activation and pooling."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from tickloom.operators.charts import ChartSpec
from tickloom.operators.sequences import CHANNELS

# Position of the normalization layer within a block; None disables it.
NORM_POSITIONS = ("before_activation", "after_activation", "after_pool", None)

# Keyed by lookback days: number of blocks, and the first block's stride and dilation along image rows.
_CHART_NETWORKS = {5: (2, 1, 1), 20: (3, 3, 2), 60: (4, 3, 3)}
_SEQUENCE_BLOCKS = {5: 1, 20: 2, 60: 3}


@dataclass(frozen=True)
class Architecture:
    """Network configuration for inputs of ``input_shape`` = (channels, rows, columns). Sequences have one column.

    Convolutions are padded by half the kernel size. ``stride`` and ``dilation`` apply to the rows of the first
    block. The head has two outputs (down, up) for classification, or one for regression. A network without
    blocks is just a head over precomputed features.
    """

    input_shape: tuple[int, int, int]
    channels: tuple[int, ...]
    kernel: tuple[int, int] = (5, 3)
    stride: int = 1
    dilation: int = 1
    pool: tuple[int, int] = (2, 1)
    norm: str | None = "before_activation"
    leak: float = 0.01
    dropout: float = 0.5
    xavier: bool = True
    outputs: int = 2

    def __post_init__(self) -> None:
        if self.norm not in NORM_POSITIONS:
            raise ValueError(f"norm must be one of {NORM_POSITIONS}, not {self.norm!r}")
        if not all(size % 2 for size in self.kernel):
            raise ValueError("kernels must be of odd size")

    @property
    def head(self) -> Architecture:
        """The head-only architecture that remains trainable when the blocks are frozen."""
        _, n_features = self.tensor_shapes["head.weight"]
        return Architecture(
            (n_features, 1, 1), (), dropout=self.dropout, outputs=self.outputs
        )

    @property
    def reads_charts(self) -> bool:
        return self.input_shape[2] > 1

    @property
    def input_columns(self) -> tuple[str, ...]:
        return ("image", "lit_value", "dark_value") if self.reads_charts else CHANNELS

    @property
    def tensor_shapes(self) -> dict[str, tuple[int, ...]]:
        """Tensor shapes by name for one ensemble member."""
        in_channels, rows, columns = self.input_shape
        rows = (
            rows - 1 - (self.dilation - 1) * (self.kernel[0] - 1)
        ) // self.stride + 1
        shapes = {}
        for block, out_channels in enumerate(self.channels, 1):
            shapes[f"conv{block}.weight"] = (
                out_channels,
                in_channels,
                *self.kernel[: 2 if self.reads_charts else 1],
            )
            shapes[f"conv{block}.bias"] = (out_channels,)
            if self.norm:
                shapes |= {
                    f"norm{block}.{name}": (out_channels,)
                    for name in ("mean", "var", "weight", "bias")
                }
            in_channels = out_channels
            rows = math.ceil(rows / self.pool[0])
            columns = math.ceil(columns / self.pool[1])
        return shapes | {
            "head.weight": (self.outputs, in_channels * rows * columns),
            "head.bias": (self.outputs,),
        }

    @property
    def size(self) -> int:
        """The number of stored values per ensemble member."""
        return sum(math.prod(shape) for shape in self.tensor_shapes.values())


def _doubling_channels(base_channels: int, n_blocks: int) -> tuple[int, ...]:
    return tuple(base_channels * 2**block for block in range(n_blocks))


def build_chart_architecture(
    days: int, channels: int = 64, outputs: int = 2
) -> Architecture:
    """Build the default chart network for a lookback of ``days``, with ``channels`` in its first block."""
    spec = ChartSpec(days)
    n_blocks, stride, dilation = _CHART_NETWORKS[days]
    shape = (1, spec.height, spec.width)
    return Architecture(
        shape,
        _doubling_channels(channels, n_blocks),
        stride=stride,
        dilation=dilation,
        outputs=outputs,
    )


def build_sequence_architecture(
    days: int, channels: int = 64, outputs: int = 2
) -> Architecture:
    """Build the default 1D sequence network for a lookback of ``days``."""
    block_channels = _doubling_channels(channels, _SEQUENCE_BLOCKS[days])
    return Architecture(
        (len(CHANNELS), days, 1), block_channels, kernel=(3, 1), outputs=outputs
    )


def build_ablation_variants(base: Architecture) -> dict[str, Architecture]:
    """Build variants that each change one aspect of ``base``: 13, or 16 if it uses stride or dilation."""
    base_channels = base.channels[0]
    n_blocks = len(base.channels)
    variants = {
        **{f"dropout_{percent}": {"dropout": percent / 100} for percent in (0, 25, 75)},
        "half_width": {
            "channels": _doubling_channels(max(base_channels // 2, 1), n_blocks)
        },
        "double_width": {"channels": _doubling_channels(2 * base_channels, n_blocks)},
        "one_block_fewer": {
            "channels": _doubling_channels(base_channels, n_blocks - 1)
        },
        "one_block_more": {"channels": _doubling_channels(base_channels, n_blocks + 1)},
        "no_normalization": {"norm": None},
        "no_xavier": {"xavier": False},
        "plain_relu": {"leak": 0.0},
        "pool_2x2": {"pool": (2, 2)},
        **{f"kernel_{rows}x3": {"kernel": (rows, 3)} for rows in (3, 7)},
    }
    if (base.stride, base.dilation) != (1, 1):
        variants |= {
            "no_stride": {"stride": 1},
            "no_dilation": {"dilation": 1},
            "no_stride_or_dilation": {"stride": 1, "dilation": 1},
        }
    return {name: replace(base, **overrides) for name, overrides in variants.items()}
