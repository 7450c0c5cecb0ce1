"""Dashboard charts and analyses of apps, campaigns and inventory."""
