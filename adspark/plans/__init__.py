"""Jobs: each public function builds one report table or analysis as a DataFrame."""
