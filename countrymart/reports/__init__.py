"""Build and publish the five standard reports and the dashboard chart datasets."""
