SELECT unnest([
    '首页频道页||精选', '首页频道页||综艺', '首页频道页||电视剧', '首页频道页||电影', '首页频道页||动漫', '王牌强档'
]) AS target
