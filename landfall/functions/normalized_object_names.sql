SELECT object_name, lower(replace(object_name, '-', '_')) AS normalized_name FROM input_files
