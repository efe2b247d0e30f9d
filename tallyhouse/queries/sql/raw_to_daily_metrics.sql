WITH $cascade
$daily_figures
