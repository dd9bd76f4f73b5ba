-- Image labels with their class names.
WITH n AS (SELECT DISTINCT label_id, label_name FROM class_names WHERE dataset = 'images')
SELECT i.image_id, i.label, n.label_name FROM images i LEFT JOIN n ON n.label_id = i.label
