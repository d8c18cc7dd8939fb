"""Line-oriented inputs and outputs: comment exports, term files, feature files, predictions."""
