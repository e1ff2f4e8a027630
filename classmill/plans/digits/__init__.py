"""Classification of 28x28 handwritten digit images with a ten-class decision tree."""
