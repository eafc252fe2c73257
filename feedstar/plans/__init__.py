"""Models and analyses composed from the operators."""
