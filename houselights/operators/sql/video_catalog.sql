SELECT video.id AS vid, video.title AS vid_title, collection.id AS pid, collection.title AS pid_title,
    class.id AS cid, class.title AS cid_title
FROM media_catalog video
JOIN media_catalog collection ON collection.kind = 'collection' AND collection.id = video.pid
JOIN media_catalog class ON class.kind = 'class' AND class.id = video.rootid
WHERE video.kind = 'video'
