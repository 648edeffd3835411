"""Mini-batch training and inference for the sequence network within a single Spark task.

The first layer is either an LSTM over a window's bars or a ReLU layer over the flattened window. Dropout,
a ReLU layer and one sigmoid unit follow. All weights are stored in one flat vector so that Spark can average
them across tasks. Inside this module, samples are columns, and a layer's last column is its bias.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np

from tickertone.models.settings import Network

DROPOUT = 0.2
ROWS_PER_BLOCK = 256

# Adam's learning rate, beta1, beta2 and epsilon, as published by Kingma and Ba (2015).
ADAM_PARAMS = (1e-3, 0.9, 0.999, 1e-8)

# A layer's output, and a backward function that maps the output gradient to the weight gradient.
ForwardPass = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]


def initial_state(settings: Network, n_inputs: int) -> np.ndarray:
    """Return a three-row state: seeded weights for windows of ``n_inputs`` values, and Adam's two moment estimates."""
    rng = np.random.default_rng(settings.seed)
    shapes = _layer_shapes(settings, n_inputs)
    state = np.zeros((3, sum(n_out * n_in for n_out, n_in in shapes)), np.float32)
    layers = _layer_views(settings, state[0], n_inputs)
    for layer in layers:
        layer[:, :-1] = rng.normal(
            0, (2 / sum(layer.shape)) ** 0.5, layer[:, :-1].shape
        )
    if settings.recurrent:
        # Set the forget gate bias to 1 so that the cell initially tends to retain its state.
        layers[0][2 * settings.first_layer : 3 * settings.first_layer, -1] = 1
    return state


def train_epoch(
    settings: Network,
    state: np.ndarray,
    inputs: np.ndarray,
    target: np.ndarray,
    epoch: int,
    shard: int = 0,
) -> np.ndarray:
    """Shuffle the samples deterministically, take one Adam step per mini-batch and return the updated state."""
    rng = np.random.default_rng([settings.seed, epoch, shard])
    state = state.copy()
    (weights, first_moment, second_moment), (learning_rate, beta1, beta2, epsilon) = (
        state,
        ADAM_PARAMS,
    )
    order = rng.permutation(len(target))
    batch_starts = range(0, len(target), settings.batch_size)
    for step, start in enumerate(batch_starts, epoch * len(batch_starts) + 1):
        rows = order[start : start + settings.batch_size]
        dropout_mask = (
            rng.random((settings.first_layer, len(rows))) >= DROPOUT
        ) / np.float32(1 - DROPOUT)
        grad = compute_gradient(
            settings, weights, inputs[rows], target[rows], dropout_mask
        )
        first_moment += (1 - beta1) * (grad - first_moment)
        second_moment += (1 - beta2) * (grad**2 - second_moment)
        weights -= (
            learning_rate
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
            * first_moment
            / (np.sqrt(second_moment) + epsilon)
        )
    return state


def probability(
    settings: Network, weights: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return each window's positive-class probability. Double precision keeps it independent of the other rows."""
    input_layer, hidden, output = _layer_views(
        settings, weights.astype(float), inputs.shape[1]
    )
    blocks = [
        block.T for block in np.array_split(inputs, len(inputs) // ROWS_PER_BLOCK + 1)
    ]
    if settings.recurrent:
        first_outputs = map(
            partial(
                _lstm_inference,
                _halve_sigmoid_weights(input_layer),
                n_bars=settings.lookback,
            ),
            blocks,
        )
    else:
        first_outputs = (_relu_forward(input_layer, block)[0] for block in blocks)
    return sigmoid(
        np.concatenate(
            [
                output[0, :-1] @ _relu_forward(hidden, first_out)[0]
                for first_out in first_outputs
            ]
        )
        + output[0, -1]
    )


def compute_gradient(
    settings: Network,
    weights: np.ndarray,
    inputs: np.ndarray,
    target: np.ndarray,
    dropout_mask: np.ndarray | int = 1,
) -> np.ndarray:
    """Compute the gradient of the mean log loss with respect to the weights."""
    probs, backward = _forward(
        settings, _layer_views(settings, weights, inputs.shape[1]), inputs, dropout_mask
    )
    return backward((probs - target.astype(weights.dtype))[None] / len(target))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _forward(
    settings: Network,
    layers: list[np.ndarray],
    inputs: np.ndarray,
    dropout_mask: np.ndarray | int = 1,
) -> ForwardPass:
    input_layer, hidden, output = layers
    first_out, first_backward = (
        _lstm_forward(input_layer, inputs.T, settings.lookback)
        if settings.recurrent
        else _relu_forward(input_layer, inputs.T)
    )
    second_out, second_backward = _relu_forward(hidden, first_out * dropout_mask)

    def backward(grad_margin: np.ndarray) -> np.ndarray:
        grad_second = output[:, :-1].T @ grad_margin * (second_out > 0)
        grads = first_backward(
            hidden[:, :-1].T @ grad_second * dropout_mask
        ), second_backward(grad_second)
        return np.concatenate(
            [*grads, grad_margin @ second_out.T, grad_margin.sum()], axis=None
        )

    return sigmoid(output[0, :-1] @ second_out + output[0, -1]), backward


def _relu_forward(layer: np.ndarray, inputs: np.ndarray) -> ForwardPass:
    output = np.maximum(layer[:, :-1] @ inputs + layer[:, -1:], 0)

    def backward(grad_output: np.ndarray) -> np.ndarray:
        grad_linear = grad_output * (output > 0)
        return np.column_stack([grad_linear @ inputs.T, grad_linear.sum(1)])

    return output, backward


def _lstm_forward(layer: np.ndarray, windows: np.ndarray, n_bars: int) -> ForwardPass:
    """Run the LSTM forward pass. Each step's input is the previous hidden state, the bar's features and a 1 for the bias."""
    units, n_rows = len(layer) // 4, windows.shape[1]
    step_inputs = np.zeros((n_bars + 1, layer.shape[1], n_rows), layer.dtype)
    step_inputs[:-1, units:-1], step_inputs[:, -1] = (
        windows.reshape(n_bars, -1, n_rows),
        1,
    )
    gates = np.empty((n_bars, 4, units, n_rows), layer.dtype)
    cell_state = np.zeros((n_bars + 1, units, n_rows), layer.dtype)
    halved = _halve_sigmoid_weights(layer)
    cell_tanh = np.empty_like(cell_state[1:])
    for bar in range(n_bars):
        output_gate, input_gate, forget_gate, candidate = _compute_gates(
            halved, step_inputs[bar], gates[bar]
        )
        np.add(
            forget_gate * cell_state[bar],
            input_gate * candidate,
            out=cell_state[bar + 1],
        )
        np.multiply(
            output_gate,
            np.tanh(cell_state[bar + 1], out=cell_tanh[bar]),
            out=step_inputs[bar + 1, :units],
        )

    def backward(grad_output: np.ndarray) -> np.ndarray:
        output_gate, input_gate, forget_gate, candidate = gates.swapaxes(0, 1)
        grad_gates = np.stack(
            [cell_tanh, candidate, cell_state[:-1], input_gate * (1 - candidate**2)],
            axis=1,
        )
        grad_gates[:, :3] *= gates[:, :3] * (1 - gates[:, :3])
        grad_cell = 0
        d_output_d_cell = output_gate * (1 - cell_tanh**2)
        for bar in reversed(range(n_bars)):
            grad_cell = grad_cell + grad_output * d_output_d_cell[bar]
            grad_gates[bar, 0] *= grad_output
            grad_gates[bar, 1:] *= grad_cell
            grad_output = layer[:, :units].T @ grad_gates[bar].reshape(len(layer), -1)
            grad_cell = grad_cell * forget_gate[bar]
        return np.tensordot(grad_gates, step_inputs[:-1], ([0, 3], [0, 2]))

    return step_inputs[-1, :units], backward


def _lstm_inference(halved: np.ndarray, windows: np.ndarray, n_bars: int) -> np.ndarray:
    """Compute only the output of ``_lstm_forward``. With no backward pass, buffers are reused at each step."""
    units, n_rows = len(halved) // 4, windows.shape[1]
    step_input = np.zeros((halved.shape[1], n_rows))
    step_input[-1] = 1
    gates = np.empty((4, units, n_rows))
    cell_state = np.zeros((units, n_rows))
    for features in windows.reshape(n_bars, -1, n_rows):
        step_input[units:-1] = features
        output_gate, input_gate, forget_gate, candidate = _compute_gates(
            halved, step_input, gates
        )
        cell_state *= forget_gate
        cell_state += np.multiply(input_gate, candidate, out=input_gate)
        np.multiply(
            output_gate, np.tanh(cell_state, out=forget_gate), out=step_input[:units]
        )
    return step_input[:units]


def _halve_sigmoid_weights(layer: np.ndarray) -> np.ndarray:
    """Return a copy with the three sigmoid gates' weights halved, so that one tanh call computes all four gates."""
    halved = layer.copy()
    halved[: 3 * len(layer) // 4] *= 0.5
    return halved


def _compute_gates(
    halved: np.ndarray, step_input: np.ndarray, gates: np.ndarray
) -> np.ndarray:
    """Fill ``gates`` in place with the gate activations for one time step."""
    np.matmul(halved, step_input, out=gates.reshape(len(halved), -1))
    sigmoids = np.tanh(gates, out=gates)[:3]
    sigmoids *= 0.5
    sigmoids += 0.5
    return gates


def _layer_shapes(settings: Network, n_inputs: int) -> list[tuple[int, int]]:
    units = settings.first_layer
    first_shape = (
        (4 * units, units + n_inputs // settings.lookback + 1)
        if settings.recurrent
        else (units, n_inputs + 1)
    )
    return [
        first_shape,
        (settings.second_layer, units + 1),
        (1, settings.second_layer + 1),
    ]


def _layer_views(
    settings: Network, weights: np.ndarray, n_inputs: int
) -> list[np.ndarray]:
    """Return the three layers as views of the flat weight vector."""
    shapes = _layer_shapes(settings, n_inputs)
    parts = np.split(weights, np.cumsum([n_out * n_in for n_out, n_in in shapes]))
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]
